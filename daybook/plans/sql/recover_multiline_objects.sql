WITH wholes AS (SELECT *, try_cast(body AS JSON) AS whole FROM {{current_objects}}),
framed AS (
    SELECT object_key, load_day, body,
           CASE WHEN NOT regexp_matches(body, '[^ \t\r\n]') THEN 'blank'
                WHEN json_type(whole) = 'OBJECT' THEN 'document'
                WHEN json_type(whole) = 'ARRAY'
                 AND len([t FOR t IN json_type(whole, '$[*]') IF t <> 'OBJECT']) = 0 THEN 'document'
                ELSE 'lines' END AS framing
    FROM wholes
),
bodies AS (
    SELECT object_key,
           CASE WHEN framing = 'document' THEN regexp_replace(body, '[\r\n]', ' ', 'g')
                ELSE body END AS body
    FROM framed
),
held AS (
    SELECT object_key, count(record) AS n_records, count(corrupt_line) AS n_corrupt,
           list(string_id ORDER BY line_no, record_no) FILTER (string_id IS NOT NULL) AS entry_ids
    FROM {{rows_of_bodies}}
    GROUP BY object_key
)
SELECT object_key, load_day, framing, coalesce(n_records, 0) AS n_records,
       coalesce(n_corrupt, 0) AS n_corrupt, coalesce(entry_ids, []) AS entry_ids
FROM framed LEFT JOIN held USING (object_key)
