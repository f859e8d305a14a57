-- Every fetch with its counts and the verdict on its chain of pages.
WITH responses AS {{judged_responses}},
bodies AS (
    SELECT * FROM (
        SELECT *, page = max(page) OVER (PARTITION BY workspace_id, user_id, load_day, run_no)
                      AS is_last
        FROM responses
    )
    WHERE status = 200
),
fetches AS (
    SELECT workspace_id, user_id, load_day, run_no, count(*) AS n_pages,
           bool_or(verdict <> 'ok') AS has_failed,
           list(page ORDER BY page) <> generate_series(1, count(*)) AS has_gap,
           arg_max_null(page_size, page) AS last_size
    FROM responses
    GROUP BY workspace_id, user_id, load_day, run_no
),
held AS (
    SELECT workspace_id, user_id, load_day, run_no, count(record) AS n_records,
           count(DISTINCT string_id) AS n_entries, count(corrupt_line) AS n_corrupt,
           count(record) FILTER (is_last) AS n_on_last_page
    FROM {{rows_of_bodies}}
    GROUP BY ALL
)
SELECT workspace_id, user_id, load_day, run_no, n_pages, coalesce(n_records, 0) AS n_records,
       coalesce(n_entries, 0) AS n_entries,
       CASE WHEN has_failed THEN 'failed'
            WHEN n_corrupt > 0 THEN 'corrupt'
            WHEN has_gap THEN 'gap'
            WHEN last_size > 0 AND n_on_last_page >= last_size THEN 'truncated'
            ELSE 'complete' END AS verdict
FROM fetches LEFT JOIN held USING (workspace_id, user_id, load_day, run_no)
