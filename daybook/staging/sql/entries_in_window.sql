WITH spans AS (SELECT *, span.start_at, span.end_at FROM time_entries),
windows AS (
    SELECT unnest([
               CASE WHEN started_at >= '2020-01-01' THEN 'since_2020' END,
               CASE WHEN started_at >= '2025-03-01' AND started_at < '2025-04-01' THEN 'march' END,
               CASE WHEN started_at < '2025-03-01' THEN 'before_march' END
           ]) AS window_name,
           entry_id, load_day, started_at
    FROM {{parsed_spans}}
)
SELECT * FROM windows WHERE window_name IS NOT NULL
