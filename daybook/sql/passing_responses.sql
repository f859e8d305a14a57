-- The responses of the runs in which every response was accepted.
SELECT *
FROM {{judged_responses}}
QUALIFY bool_and(verdict = 'ok') OVER (PARTITION BY load_day, run_no)
