WITH stored AS (SELECT load_day, count(*) AS n_objects FROM {{current_objects}} GROUP BY load_day),
held AS (
    SELECT load_day, count(*) AS n, count(corrupt_line) AS n_corrupt
    FROM {{object_rows}}
    GROUP BY load_day
),
days AS (
    SELECT unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day
    FROM stored
)
SELECT load_day, coalesce(n_objects, 0) AS n_objects, coalesce(n, 0) AS n_rows,
       coalesce(n_corrupt, 0) AS n_corrupt, n IS NOT NULL AS would_write
FROM days
LEFT JOIN stored USING (load_day)
LEFT JOIN held USING (load_day)
