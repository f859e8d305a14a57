WITH RECURSIVE records AS (SELECT record FROM {{object_rows}} WHERE corrupt_line IS NULL),
nodes(path, node) AS (
    SELECT NULL::VARCHAR, record FROM records
    UNION ALL
    SELECT unnest(CASE WHEN json_type(node) = 'OBJECT'
                       THEN [concat_ws('.', path, name) FOR name IN json_keys(node)]
                       ELSE [path || '[]' FOR element IN json_extract(node, '$[*]')] END),
           unnest(CASE WHEN json_type(node) = 'OBJECT' THEN json_extract(node, '$.*')
                       ELSE json_extract(node, '$[*]') END)
    FROM nodes
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
),
scalars AS (
    SELECT path, coalesce(json_type(node), 'NULL') AS type,
           CASE WHEN type = 'VARCHAR' THEN node ->> '$' END AS text,
           CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (node ->> '$')::DOUBLE END
               AS number
    FROM nodes
    WHERE type NOT IN ('OBJECT', 'ARRAY')
)
SELECT path, count(*) AS n_values, count(*) FILTER (type = 'NULL') AS n_nulls,
       count(DISTINCT text) AS n_distinct_strings, max(length(text)) AS max_chars,
       min(number) AS min_number, max(number) AS max_number
FROM scalars
GROUP BY path
