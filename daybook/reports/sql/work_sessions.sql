WITH scanned AS (
    SELECT *, max(ended_at) OVER (
                  PARTITION BY user_id ORDER BY started_at, entry_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) AS busy_until
    FROM {{timed_entries}}
),
numbered AS (
    SELECT *, count(*) FILTER (started_at > busy_until + INTERVAL 900 SECOND)
                  OVER (PARTITION BY user_id ORDER BY started_at, entry_id) AS session_no
    FROM scanned
)
SELECT user_id, min(started_at) AS session_start, max(ended_at) AS session_end,
       count(*) AS n_entries, sum(seconds)::BIGINT AS logged_seconds,
       sum(greatest(date_diff('second', greatest(started_at, busy_until), ended_at), 0))::BIGINT
           AS covered_seconds
FROM numbered
GROUP BY user_id, session_no
