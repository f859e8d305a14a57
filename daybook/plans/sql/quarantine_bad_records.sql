WITH spans AS {{object_rows}}
SELECT object_key, string_id AS entry_id,
       CASE WHEN corrupt_line IS NOT NULL THEN 'malformed'
            WHEN coalesce(string_id, '') = '' THEN 'no_id'
            WHEN json_type(record, '$.billable') NOT IN ('NULL', 'BOOLEAN')
              OR json_type(record, '$.tags') NOT IN ('NULL', 'ARRAY') THEN 'wrong_type'
            WHEN started_at IS NULL THEN 'bad_start'
            WHEN end_at IS NOT NULL AND (ended_at IS NULL OR ended_at < started_at) THEN 'bad_end'
            ELSE 'accepted' END AS verdict
FROM {{parsed_spans}}
