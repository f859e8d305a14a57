WITH RECURSIVE chains(member, reached, visited) AS (
    SELECT user_id, user_id, [user_id] FROM people
    UNION ALL
    SELECT member, manager_id, list_append(visited, manager_id)
    FROM chains JOIN people ON user_id = reached
    WHERE manager_id IN (SELECT user_id FROM people) AND NOT list_contains(visited, manager_id)
),
own AS (SELECT user_id AS member, sum(seconds) AS seconds FROM {{timed_entries}} GROUP BY user_id)
SELECT reached AS user_id, count(*) AS n_members, max(len(visited) - 1)::INTEGER AS depth,
       coalesce(sum(seconds) FILTER (member = reached), 0)::BIGINT AS own_seconds,
       coalesce(sum(seconds), 0)::BIGINT AS team_seconds
FROM chains LEFT JOIN own USING (member)
GROUP BY reached
