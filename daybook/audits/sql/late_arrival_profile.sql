WITH spans AS (
    SELECT load_day, span.start_at, span.end_at
    FROM time_entries
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY fetched_at) = 1
),
lags AS (
    SELECT (load_day - started_at::DATE)::INTEGER AS lag_days, count(*) AS n_entries
    FROM {{parsed_spans}}
    WHERE started_at IS NOT NULL
    GROUP BY lag_days
)
SELECT *, sum(n_entries) OVER (ORDER BY lag_days) / sum(n_entries) OVER () AS cumulative_share
FROM lags
