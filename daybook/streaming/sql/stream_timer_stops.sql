WITH sightings AS MATERIALIZED (
    SELECT entry_id, user_id, load_day, timezone('UTC', fetched_at) AS seen_at, span.*
    FROM time_entries
),
running AS (
    SELECT entry_id, user_id, load_day, seen_at AS running_seen_at
    FROM sightings
    WHERE start_at IS NOT NULL AND end_at IS NULL
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY seen_at) = 1
),
stops AS (SELECT entry_id, seen_at, end_at FROM sightings WHERE end_at IS NOT NULL)
SELECT running.*, min(seen_at) AS stopped_seen_at, arg_min(stops.end_at, seen_at) AS end_at
FROM running LEFT JOIN stops ON running.entry_id = stops.entry_id AND seen_at > running_seen_at
GROUP BY ALL
