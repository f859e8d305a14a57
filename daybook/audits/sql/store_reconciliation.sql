WITH landed AS (
    SELECT load_day, max(run_no) AS landed_run FROM {{passing_responses}} GROUP BY load_day
),
converted AS (SELECT load_day, run_no, count(*) AS n FROM {{loaded_rows}} GROUP BY ALL)
SELECT load_day, CASE WHEN landed_run = run_no THEN n ELSE 0 END AS n_raw,
       n AS n_columnar, n AS n_bronze,
       CASE WHEN landed_run = run_no THEN 'in_step' ELSE 'emptied' END AS state
FROM converted JOIN landed USING (load_day)
