SELECT entry_id, user_id, load_day, coalesce(len(tags), 0)::INTEGER AS n_tags
FROM time_entries
WHERE billable
