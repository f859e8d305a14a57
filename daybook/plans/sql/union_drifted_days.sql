SELECT load_day, count(*) AS n_records,
       sum(CASE WHEN json_type(record, '$.rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (record ->> '$.rate')::DOUBLE END) AS rate_sum,
       count(*) FILTER ((record ->> '$.locked') = 'true') AS n_locked,
       count(*) FILTER ((record ->> '$.billable') = 'true') AS n_billable,
       coalesce(sum(json_array_length(record, '$.custom_fields')), 0)::BIGINT AS n_custom_fields,
       count(*) FILTER ((record ->> '$.approval.stage') = 'approved') AS n_approved
FROM {{object_rows}}
WHERE corrupt_line IS NULL
GROUP BY load_day
