-- The current entries that end after they start.
WITH spans AS {{current_entries}}
SELECT *, date_diff('second', started_at, ended_at) AS seconds, started_at::DATE AS work_day
FROM {{parsed_spans}}
WHERE ended_at > started_at
