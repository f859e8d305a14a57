-- The rows of each day's highest passing run that has any.
WITH bodies AS {{passing_responses}}
SELECT *
FROM {{rows_of_bodies}}
QUALIFY run_no = max(run_no) OVER (PARTITION BY load_day)
