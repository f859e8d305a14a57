-- The enclosing query's bodies, as one row per record or corrupt line.
WITH lines AS (
    SELECT * EXCLUDE (body, parts), unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(body, '[\r\n]') AS parts FROM bodies)
),
elements AS (
    SELECT *, CASE json_type(try_cast(line AS JSON))
                  WHEN 'OBJECT' THEN [try_cast(line AS JSON)]
                  WHEN 'ARRAY' THEN json_extract(try_cast(line AS JSON), '$[*]')
              END AS elements
    FROM lines
    WHERE regexp_matches(line, '[^ \t]')
),
judged AS (
    SELECT *, coalesce(len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements), false)
                  AS is_valid
    FROM elements
)
SELECT * EXCLUDE (line, elements, is_valid),
       CASE WHEN NOT is_valid THEN line END AS corrupt_line,
       unnest(CASE WHEN is_valid THEN elements ELSE [NULL] END) AS record,
       generate_subscripts(CASE WHEN is_valid THEN elements ELSE [NULL] END, 1) AS record_no
FROM judged
