-- Offsets and their changes fall on quarter hours, so a quarter hour lies within one local day.
WITH zones AS (
    SELECT user_id, time_zone FROM people
    WHERE time_zone LIKE '%/%' AND time_zone NOT LIKE 'SystemV/%'
      AND time_zone IN (SELECT name FROM pg_timezone_names())
),
quarters AS (
    SELECT entry_id, user_id, coalesce(time_zone, 'UTC') AS time_zone,
           epoch(started_at)::BIGINT AS first_second, epoch(ended_at)::BIGINT AS end_second,
           unnest(range(floor(epoch(started_at) / 900)::BIGINT * 900, epoch(ended_at)::BIGINT, 900))
               AS quarter
    FROM {{timed_entries}} LEFT JOIN zones USING (user_id)
)
SELECT user_id, timezone(time_zone, to_timestamp(quarter))::DATE AS local_day,
       sum(least(end_second, quarter + 900) - greatest(first_second, quarter))::BIGINT
           AS total_seconds,
       count(DISTINCT entry_id) AS n_entries
FROM quarters
GROUP BY ALL
