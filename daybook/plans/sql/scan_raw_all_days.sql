SELECT load_day, corrupt_line IS NOT NULL AS is_corrupt, string_id AS entry_id,
       CASE WHEN json_type(record, '$.rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (record ->> '$.rate')::DOUBLE END AS rate,
       CASE WHEN json_type(record, '$.locked') = 'BOOLEAN'
            THEN (record ->> '$.locked') = 'true' END AS locked,
       CASE WHEN json_type(record, '$.approval.stage') = 'VARCHAR'
            THEN record ->> '$.approval.stage' END AS approval_stage,
       CASE WHEN json_type(record, '$.custom_fields') = 'ARRAY'
            THEN json_array_length(record, '$.custom_fields')::INTEGER END AS n_custom_fields
FROM {{object_rows}}
