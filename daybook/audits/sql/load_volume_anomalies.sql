WITH counts AS (
    SELECT workspace_id, load_day, count(DISTINCT entry_id) AS n FROM time_entries GROUP BY ALL
),
calendar AS (
    SELECT workspace_id, unnest((
        SELECT generate_series(min(load_day), max(load_day), INTERVAL 1 DAY) FROM counts
    ))::DATE AS load_day
    FROM (SELECT DISTINCT workspace_id FROM counts)
),
filled AS (
    SELECT workspace_id, load_day, coalesce(n, 0) AS n_entries
    FROM calendar LEFT JOIN counts USING (workspace_id, load_day)
),
judged AS (
    SELECT *, list_sort([
        lag(n_entries, 7) OVER w, lag(n_entries, 14) OVER w, lag(n_entries, 21) OVER w
    ])[2] AS usual
    FROM filled
    WINDOW w AS (PARTITION BY workspace_id ORDER BY load_day)
    QUALIFY row_number() OVER w > 21
)
SELECT *, CASE WHEN 2 * n_entries < usual THEN 'drop' WHEN n_entries > 2 * usual THEN 'spike' END
              AS anomaly
FROM judged
WHERE usual >= 10 AND anomaly IS NOT NULL
