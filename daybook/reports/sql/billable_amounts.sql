WITH rates AS (
    SELECT user_id, timezone('UTC', valid_from) AS since, cents_per_hour,
           CASE WHEN cents_per_hour IS NOT NULL THEN currency END AS currency
    FROM hourly_rates
    QUALIFY row_number() OVER (PARTITION BY user_id, valid_from ORDER BY rate_id DESC) = 1
),
entries AS (SELECT * FROM {{timed_entries}} WHERE billable),
totals AS (
    SELECT workspace_id, project_id, date_trunc('month', work_day)::DATE AS month_start, currency,
           count(*) AS n_entries, sum(seconds)::BIGINT AS total_seconds,
           sum(seconds::HUGEINT * cents_per_hour) FILTER (currency IS NOT NULL) AS cent_seconds
    FROM entries ASOF LEFT JOIN rates ON entries.user_id = rates.user_id AND started_at >= since
    GROUP BY ALL
)
SELECT * EXCLUDE (cent_seconds),
       (sign(cent_seconds) * ((abs(cent_seconds) + 1800) // 3600))::BIGINT AS amount_cents
FROM totals
