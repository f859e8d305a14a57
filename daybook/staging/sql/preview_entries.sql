SELECT row_number() OVER (ORDER BY seen DESC, entry_id)::INTEGER AS row_no,
       entry_id, user_id, description, start_at, timezone('UTC', seen) AS fetched_at
FROM (
    SELECT DISTINCT entry_id, user_id, description, span.start_at, fetched_at AS seen
    FROM time_entries
)
QUALIFY row_no <= 5
