-- The rows of the enclosing query's bodies, with the fields of an entry as text.
SELECT *,
       record ->> '$.entry_id' AS entry_id,
       CASE WHEN json_type(record, '$.entry_id') = 'VARCHAR' THEN record ->> '$.entry_id' END
           AS string_id,
       record ->> '$.user_id' AS record_user_id,
       record ->> '$.project_id' AS project_id,
       record ->> '$.description' AS description,
       record ->> '$.span.start_at' AS start_at,
       record ->> '$.span.end_at' AS end_at
FROM {{split_bodies}}
