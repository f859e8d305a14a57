WITH stepped AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', received_at)) AS step
    FROM {{judged_responses}}
)
SELECT workspace_id, window_start, count(*) AS n_responses,
       count(*) FILTER (verdict <> 'ok') AS n_failed, count(*) FILTER (status = 429) AS n_throttled,
       max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT *, unnest([step, step - INTERVAL 5 MINUTE]) AS window_start FROM stepped)
GROUP BY ALL
