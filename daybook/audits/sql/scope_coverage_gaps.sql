WITH due AS {{due_scope_days}},
answered AS (SELECT * FROM {{judged_responses}} WHERE page = 1 AND verdict = 'ok'),
missed AS (
    SELECT *, (row_number() OVER (PARTITION BY workspace_id, user_id ORDER BY load_day))::INTEGER
                  AS n
    FROM due ANTI JOIN answered USING (workspace_id, user_id, load_day)
)
SELECT workspace_id, user_id, min(load_day) AS gap_start, max(load_day) AS gap_end,
       count(*)::INTEGER AS n_days
FROM missed
GROUP BY workspace_id, user_id, load_day - n
