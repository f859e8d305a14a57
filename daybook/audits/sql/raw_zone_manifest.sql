WITH writes AS (
    SELECT *, lag(body) OVER (PARTITION BY object_key ORDER BY put_id) AS body_before
    FROM {{dated_writes}}
)
SELECT object_key, load_day, count(*) AS n_puts, count(*) FILTER (body <> body_before) AS n_changes,
       timezone('UTC', arg_max(written_at, put_id)) AS written_at,
       strlen(arg_max(body, put_id)) AS n_bytes, sha256(arg_max(body, put_id)) AS body_sha256
FROM writes
GROUP BY object_key, load_day
