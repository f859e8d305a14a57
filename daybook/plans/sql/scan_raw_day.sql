SELECT entry_id, record_user_id AS user_id, description, start_at,
       record ->> '$.span.duration' AS duration,
       record ->> '$.approval.stage' AS approval_stage,
       corrupt_line
FROM {{object_rows}}
WHERE load_day = DATE '2025-04-22'
