SELECT load_day, entry_id, record_user_id AS user_id, description, start_at, end_at, corrupt_line
FROM {{loaded_rows}}
