WITH weeks AS (
    SELECT user_id, date_trunc('week', work_day)::DATE AS week_start,
           list({'weekday': isodow(work_day), 'seconds': seconds}) AS entries,
           sum(seconds)::BIGINT AS total_seconds,
           coalesce(sum(seconds) FILTER (billable), 0)::BIGINT AS billable_seconds
    FROM {{timed_entries}}
    GROUP BY ALL
)
SELECT user_id, week_start,
       [coalesce(list_sum([e.seconds FOR e IN entries IF e.weekday = d]), 0)::BIGINT
            FOR d IN generate_series(1, 7)] AS weekday_seconds,
       total_seconds, billable_seconds,
       CASE WHEN weekly_hours > 0 THEN total_seconds / (3600 * weekly_hours::BIGINT) END
           AS utilization
FROM weeks LEFT JOIN people USING (user_id)
