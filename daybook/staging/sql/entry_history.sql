WITH sightings AS (
    SELECT DISTINCT entry_id, timezone('UTC', fetched_at) AS seen, project_id, description,
                    billable, tags, span.start_at, span.end_at
    FROM time_entries
),
compared AS (
    SELECT *, row_number() OVER w = 1 AS is_first, [
        CASE WHEN project_id IS DISTINCT FROM lag(project_id) OVER w THEN 'project_id' END,
        CASE WHEN description IS DISTINCT FROM lag(description) OVER w THEN 'description' END,
        CASE WHEN billable IS DISTINCT FROM lag(billable) OVER w THEN 'billable' END,
        CASE WHEN tags IS DISTINCT FROM lag(tags) OVER w THEN 'tags' END,
        CASE WHEN start_at IS DISTINCT FROM lag(start_at) OVER w THEN 'start_at' END,
        CASE WHEN end_at IS DISTINCT FROM lag(end_at) OVER w THEN 'end_at' END
    ] AS differences
    FROM sightings
    WINDOW w AS (PARTITION BY entry_id ORDER BY seen)
)
SELECT entry_id, (row_number() OVER w)::INTEGER AS version_no, seen AS valid_from,
       lead(seen) OVER w AS valid_to,
       [d FOR d IN differences IF d IS NOT NULL AND NOT is_first] AS changed_fields,
       project_id, billable, start_at, end_at
FROM compared
WHERE is_first OR list_count(differences) > 0
WINDOW w AS (PARTITION BY entry_id ORDER BY seen)
