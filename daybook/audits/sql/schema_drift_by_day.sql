WITH records AS (SELECT load_day, record FROM {{object_rows}} WHERE corrupt_line IS NULL),
members AS (
    SELECT load_day, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS type
    FROM records
),
kinds AS (
    SELECT DISTINCT load_day, field,
           CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN 'integer'
                WHEN type = 'DOUBLE' THEN 'fraction'
                WHEN type = 'VARCHAR' THEN 'string'
                WHEN type <> 'NULL' THEN lower(type) END AS kind
    FROM members
),
fields AS (
    SELECT load_day, field, coalesce(string_agg(kind, ',' ORDER BY kind), 'null') AS kinds
    FROM kinds
    GROUP BY ALL
),
steps AS (
    SELECT load_day, lag(load_day) OVER (ORDER BY load_day) AS previous_day
    FROM (SELECT DISTINCT load_day FROM records)
    QUALIFY previous_day IS NOT NULL
),
earlier AS (
    SELECT steps.*, field, kinds AS old_kinds
    FROM steps JOIN fields ON fields.load_day = previous_day
),
later AS (SELECT steps.*, field, kinds AS new_kinds FROM steps JOIN fields USING (load_day))
SELECT load_day, field, previous_day,
       CASE WHEN old_kinds IS NULL THEN 'added'
            WHEN new_kinds IS NULL THEN 'removed'
            ELSE 'retyped' END AS change,
       old_kinds, new_kinds
FROM earlier FULL JOIN later USING (load_day, field, previous_day)
WHERE old_kinds IS DISTINCT FROM new_kinds
