SELECT load_day, object_key, corrupt_line IS NOT NULL AS is_corrupt, entry_id, description
FROM {{object_rows}}
