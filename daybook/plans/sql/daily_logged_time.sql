WITH spans AS {{loaded_rows}}
SELECT load_day, count(*) AS n_entries,
       count(DISTINCT record_user_id) FILTER (json_type(record, '$.user_id') = 'VARCHAR')
           AS n_users,
       sum(greatest(date_diff('second', started_at, ended_at), 0))::BIGINT AS total_seconds
FROM {{parsed_spans}}
WHERE corrupt_line IS NULL
GROUP BY load_day
