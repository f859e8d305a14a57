-- The enclosing query's spans, with start_at and end_at as UTC timestamps where they are readable.
SELECT * EXCLUDE (instants), instants[1] AS started_at, instants[2] AS ended_at
FROM (
    SELECT *, [
        CASE WHEN t >= '0001' AND t SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ'
             THEN try_strptime(t, '%Y-%m-%dT%H:%M:%SZ') END
        FOR t IN [start_at, end_at]
    ] AS instants
    FROM spans
)
