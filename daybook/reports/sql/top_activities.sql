WITH totals AS (
    SELECT workspace_id,
           trim(regexp_replace(lower(description), '[ \t\r\n]+', ' ', 'g'), ' ') AS activity,
           count(*) AS n_entries, sum(seconds)::BIGINT AS total_seconds
    FROM {{timed_entries}}
    WHERE activity <> ''
    GROUP BY ALL
)
SELECT workspace_id,
       (row_number() OVER longest_first)::INTEGER AS place,
       activity, n_entries, total_seconds
FROM totals
WINDOW longest_first AS (PARTITION BY workspace_id ORDER BY total_seconds DESC, activity)
QUALIFY place <= 5
