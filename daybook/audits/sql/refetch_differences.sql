WITH bodies AS (
    SELECT * FROM {{passing_responses}} SEMI JOIN time_entries USING (load_day)
    QUALIFY run_no = max(run_no) OVER (PARTITION BY load_day)
),
fetched AS (
    SELECT load_day, string_id AS entry_id,
           list_sort(list(DISTINCT [project_id, description, start_at, end_at])) AS new_content
    FROM {{rows_of_bodies}}
    WHERE string_id IS NOT NULL
    GROUP BY load_day, string_id
),
stored AS (
    SELECT load_day, entry_id,
           list_sort(list(DISTINCT [project_id, description, span.start_at, span.end_at]))
               AS old_content
    FROM time_entries SEMI JOIN bodies USING (load_day)
    GROUP BY load_day, entry_id
)
SELECT load_day, entry_id,
       CASE WHEN old_content IS NULL THEN 'added'
            WHEN new_content IS NULL THEN 'missing'
            ELSE 'changed' END AS difference
FROM stored FULL JOIN fetched USING (load_day, entry_id)
WHERE old_content IS DISTINCT FROM new_content
