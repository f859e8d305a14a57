-- The days on which each scope is due, from the first to the last day that has responses.
WITH bounds AS (SELECT min(load_day) AS first_day, max(load_day) AS last_day FROM api_responses)
SELECT DISTINCT workspace_id, user_id, unnest(generate_series(
    greatest(first_load_day, first_day), least(last_load_day, last_day), INTERVAL 1 DAY
))::DATE AS load_day
FROM source_scopes JOIN bounds ON first_day IS NOT NULL
