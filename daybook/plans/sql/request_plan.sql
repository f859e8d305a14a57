WITH covered AS (
    SELECT *, unnest(generate_series(
                  first_load_day, least(last_load_day, DATE '2025-04-23'), INTERVAL 1 DAY
              ))::DATE AS load_day
    FROM source_scopes
)
SELECT workspace_id, user_id, load_day,
       'https://service.invalid/api/v1/workspaces/' || workspace_id || '/user/' || user_id
           || '/time-entries' AS url,
       load_day || 'T00:00:00Z' AS window_start,
       (load_day + 1) || 'T00:00:00Z' AS window_end,
       max(page_size) FILTER (page_size > 0) AS page_size
FROM covered
GROUP BY workspace_id, user_id, load_day
