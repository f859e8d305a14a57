WITH bodies AS (SELECT received_at, body FROM api_responses WHERE status = 200),
stops AS (SELECT string_id, received_at FROM {{rows_of_bodies}} WHERE end_at IS NOT NULL),
findings AS (
    SELECT workspace_id, user_id, load_day, 'unasked' AS reason
    FROM {{due_scope_days}} ANTI JOIN api_responses USING (workspace_id, user_id, load_day)
    UNION
    SELECT workspace_id, user_id, load_day, arg_max(verdict, run_no)
    FROM {{page_chains}}
    GROUP BY ALL
    UNION
    SELECT workspace_id, user_id, load_day, 'open_timer'
    FROM {{current_entries}} ANTI JOIN stops ON string_id = entry_id AND received_at > fetched_at
    WHERE start_at IS NOT NULL AND end_at IS NULL
)
SELECT workspace_id, user_id, load_day, list(reason ORDER BY reason) AS reasons
FROM findings
WHERE reason <> 'complete'
GROUP BY ALL
