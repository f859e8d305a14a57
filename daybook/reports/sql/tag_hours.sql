WITH cleaned AS (
    SELECT *, list_distinct([nullif(trim(lower(t), ' '), '') FOR t IN tags]) AS names
    FROM {{timed_entries}}
)
SELECT workspace_id, tag, count(*) AS n_entries, count(DISTINCT user_id) AS n_users,
       sum(seconds)::BIGINT AS total_seconds
FROM (SELECT *, unnest(CASE WHEN len(names) > 0 THEN names ELSE [NULL] END) AS tag FROM cleaned)
GROUP BY ALL
