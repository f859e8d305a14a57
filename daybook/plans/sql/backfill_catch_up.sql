WITH days AS (
    SELECT unnest(generate_series(DATE '2025-02-24', DATE '2025-04-23', INTERVAL 1 DAY))::DATE
        AS load_day
),
publishes AS (
    SELECT load_day, arg_max_null(outcome, attempt_id) AS outcome
    FROM task_runs
    WHERE task = 'publish'
    GROUP BY load_day
),
passing AS (SELECT DISTINCT load_day, true AS has_passed FROM {{passing_responses}}),
loaded AS (SELECT load_day, count(*) AS n_loaded FROM {{loaded_rows}} GROUP BY load_day),
stored AS (SELECT load_day, count(*) AS n_stored FROM time_entries GROUP BY load_day)
SELECT load_day,
       CASE WHEN outcome = 'success' THEN 'skipped'
            WHEN has_passed IS NULL THEN 'failed'
            WHEN n_loaded IS NULL THEN 'empty'
            ELSE 'loaded' END AS action,
       CASE WHEN action = 'loaded' THEN n_loaded ELSE coalesce(n_stored, 0) END AS n_rows
FROM days
LEFT JOIN publishes USING (load_day)
LEFT JOIN passing USING (load_day)
LEFT JOIN loaded USING (load_day)
LEFT JOIN stored USING (load_day)
