SELECT load_day, entry_id, record_user_id AS user_id, description, start_at, end_at,
       CASE WHEN json_type(record, '$.tags') = 'ARRAY' THEN record ->> '$.tags[*]' END AS tags,
       corrupt_line
FROM {{object_rows}}
