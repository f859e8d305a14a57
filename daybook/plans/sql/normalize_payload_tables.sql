WITH records AS (
    SELECT object_key, load_day, string_id AS entry_id, record,
           (row_number() OVER (PARTITION BY object_key ORDER BY line_no, record_no))::INTEGER AS n
    FROM {{object_rows}}
    WHERE record IS NOT NULL
),
lists AS (
    SELECT object_key, load_day, n, entry_id,
           unnest(json_keys(record)) AS list_name, unnest(json_extract(record, '$.*')) AS list,
           generate_subscripts(json_keys(record), 1) AS place
    FROM records
),
last_lists AS (
    SELECT * FROM lists
    QUALIFY place = max(place) OVER (PARTITION BY object_key, n, list_name)
),
elements AS (
    SELECT object_key, load_day, n, entry_id, list_name,
           generate_subscripts(json_extract(list, '$[*]'), 1)::INTEGER AS element_no,
           unnest(json_extract(list, '$[*]')) AS element
    FROM last_lists
    WHERE json_type(list) = 'ARRAY'
),
filled AS (
    SELECT *, CASE WHEN json_type(element) = 'OBJECT'
                   THEN [[f[1], f[2]] FOR f IN list_zip(json_keys(element), element ->> '$.*')
                         IF f[2] IS NOT NULL]
                   ELSE [[NULL, element ->> '$']] END AS cells
    FROM elements
)
SELECT object_key, load_day, n AS record_no, entry_id, list_name, element_no,
       cell[1] AS field_name, cell[2] AS value
FROM (SELECT *, unnest(if(len(cells) = 0, [[NULL, NULL]], cells)) AS cell FROM filled)
