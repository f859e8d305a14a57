WITH bodies AS {{judged_responses}},
fetched AS {{rows_of_bodies}},
bad AS (
    SELECT workspace_id, user_id, load_day, run_no FROM bodies WHERE verdict <> 'ok'
    UNION
    SELECT workspace_id, user_id, load_day, run_no FROM fetched WHERE string_id IS NULL
),
chosen AS (
    SELECT workspace_id, user_id, load_day, max(run_no) AS run_no
    FROM bodies ANTI JOIN bad USING (workspace_id, user_id, load_day, run_no)
    GROUP BY ALL
)
SELECT workspace_id, user_id, load_day, entry_id, description, 'fetched' AS origin
FROM fetched SEMI JOIN chosen USING (workspace_id, user_id, load_day, run_no)
UNION ALL
SELECT workspace_id, user_id, load_day, entry_id, description, 'stored'
FROM time_entries ANTI JOIN chosen USING (workspace_id, user_id, load_day)
