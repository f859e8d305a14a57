SELECT entry_id, workspace_id, user_id, load_day, timezone('UTC', fetched_at) AS fetched_at
FROM time_entries SEMI JOIN source_scopes USING (workspace_id, user_id)
