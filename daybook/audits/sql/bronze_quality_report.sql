WITH spans AS (
    SELECT entry_id, fetched_at, load_day, user_id, project_id, span.start_at, span.end_at,
           count(*) AS n_copies
    FROM time_entries
    GROUP BY ALL
),
sightings AS (
    SELECT *, fetched_at < max(fetched_at) OVER (PARTITION BY entry_id) AS is_superseded
    FROM {{parsed_spans}}
)
SELECT load_day, sum(n_copies)::BIGINT AS n_rows, sum(n_copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (is_superseded) AS n_superseded,
       count(*) FILTER (started_at IS NULL) AS n_bad_start,
       count(*) FILTER (started_at IS NOT NULL AND end_at IS NULL) AS n_running,
       count(*) FILTER (end_at IS NOT NULL AND (ended_at IS NULL OR ended_at < started_at))
           AS n_bad_end,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM people)) AS n_unknown_user,
       count(project_id) FILTER (project_id NOT IN (SELECT project_id FROM projects))
           AS n_unknown_project
FROM sightings
GROUP BY load_day
