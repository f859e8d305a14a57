WITH days AS (
    SELECT project_id, work_day, sum(seconds)::BIGINT AS day_seconds
    FROM {{timed_entries}}
    GROUP BY ALL
)
SELECT project_id, work_day, day_seconds,
       (sum(day_seconds) OVER (PARTITION BY project_id ORDER BY work_day))::BIGINT
           AS cumulative_seconds,
       CASE WHEN budget_hours > 0 THEN 3600 * budget_hours::BIGINT - cumulative_seconds END
           AS remaining_seconds
FROM days JOIN projects USING (project_id)
