SELECT entry_id, user_id, project_id, description, billable, start_at, end_at, load_day,
       timezone('UTC', fetched_at) AS fetched_at
FROM {{current_entries}}
