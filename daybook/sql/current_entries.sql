-- The latest-fetched row of each entry, with the span's fields as columns.
SELECT *, span.start_at, span.end_at, span.duration
FROM time_entries
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY fetched_at DESC) = 1
