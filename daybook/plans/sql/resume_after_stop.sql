WITH last_attempts AS (
    SELECT load_day, task, arg_max_null(outcome, attempt_id) AS outcome FROM task_runs GROUP BY ALL
),
days AS (
    SELECT load_day, coalesce(list(task) FILTER (outcome = 'success'), []) AS finished
    FROM last_attempts
    GROUP BY load_day
),
landed AS (SELECT load_day, count(*) AS n_landed FROM {{object_rows}} GROUP BY load_day),
stored AS (SELECT load_day, count(*) AS n_stored FROM time_entries GROUP BY load_day)
SELECT load_day,
       [t FOR t IN ['extract', 'convert', 'publish', 'done']
            IF t = 'done' OR NOT list_contains(finished, t)][1] AS resume_at,
       coalesce(CASE WHEN resume_at = 'convert' THEN n_landed END, n_stored, 0) AS n_rows
FROM days
LEFT JOIN landed USING (load_day)
LEFT JOIN stored USING (load_day)
