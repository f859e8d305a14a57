WITH known AS (SELECT * FROM time_entries WHERE fetched_at < TIMESTAMPTZ '2025-04-02 00:00:00+00'),
spans AS (
    SELECT workspace_id, project_id, span.start_at, span.end_at, 'closed' AS version
    FROM known
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY fetched_at DESC) = 1
    UNION ALL
    SELECT workspace_id, project_id, start_at, end_at,
           CASE WHEN entry_id IN (SELECT entry_id FROM known) THEN 'current' ELSE 'late' END
    FROM {{current_entries}}
),
counted AS (
    SELECT *, date_diff('second', started_at, ended_at) AS seconds
    FROM {{parsed_spans}}
    WHERE ended_at > started_at AND started_at < DATE '2025-04-01'
)
SELECT workspace_id, project_id, date_trunc('month', started_at)::DATE AS month_start,
       sum(if(version = 'closed', seconds, 0))::BIGINT AS closed_seconds,
       sum(if(version = 'late', seconds, 0))::BIGINT AS late_seconds,
       sum(CASE version WHEN 'current' THEN seconds WHEN 'closed' THEN -seconds ELSE 0 END)::BIGINT
           AS corrected_seconds,
       sum(if(version = 'closed', 0, seconds))::BIGINT AS current_seconds
FROM counted
GROUP BY ALL
HAVING late_seconds <> 0 OR corrected_seconds <> 0
