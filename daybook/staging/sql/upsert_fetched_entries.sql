WITH bodies AS (SELECT received_at, body FROM api_responses WHERE status = 200),
versions AS (
    SELECT entry_id, project_id, description, start_at, end_at,
           fetched_at AS seen, true AS is_stored
    FROM {{current_entries}}
    UNION ALL
    SELECT string_id, project_id, description, start_at, end_at, received_at, false
    FROM {{rows_of_bodies}}
    WHERE string_id IS NOT NULL
)
SELECT entry_id, project_id, description, start_at, end_at, timezone('UTC', seen) AS seen_at,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY entry_id) THEN 'updated'
            ELSE 'inserted' END AS action
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY entry_id
    ORDER BY seen DESC, is_stored DESC, project_id DESC NULLS LAST, description DESC NULLS LAST,
             start_at DESC NULLS LAST, end_at DESC NULLS LAST
) = 1
