SELECT entry_id, workspace_id, user_id, project_id, description, billable, tags,
       span.start_at, span.end_at, span.duration, load_day,
       timezone('UTC', fetched_at) AS fetched_at
FROM time_entries
