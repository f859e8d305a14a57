WITH spans AS {{current_entries}},
logged AS (
    SELECT DISTINCT user_id, started_at::DATE AS last_logged_day
    FROM {{parsed_spans}}
    WHERE started_at IS NOT NULL
),
due AS (
    SELECT user_id,
           unnest((SELECT list(DISTINCT load_day) FROM time_entries WHERE isodow(load_day) <= 5))
               AS missing_day
    FROM people
    WHERE weekly_hours > 0
),
latest AS (
    SELECT due.user_id, missing_day, max(last_logged_day) AS last_logged_day
    FROM due JOIN logged ON due.user_id = logged.user_id AND last_logged_day <= missing_day
    GROUP BY ALL
)
SELECT * FROM latest WHERE last_logged_day < missing_day
