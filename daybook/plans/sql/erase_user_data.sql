WITH items AS (
    SELECT 'raw' AS store, string_split(object_key, '/')[2] AS user_id
    FROM (SELECT DISTINCT object_key FROM raw_objects)
    UNION ALL
    SELECT unnest(['columnar', 'bronze']), user_id FROM time_entries
)
SELECT store, user_id, count(*) AS n_items
FROM items ANTI JOIN (SELECT user_id FROM people WHERE erase_requested) USING (user_id)
GROUP BY ALL
