WITH RECURSIVE members AS (SELECT DISTINCT user_id, project_id FROM {{current_entries}}),
reach(user_id, reached) AS (
    SELECT user_id, user_id FROM members
    UNION
    SELECT reach.user_id, other.user_id
    FROM reach
    JOIN members AS one ON one.user_id = reached
    JOIN members AS other ON other.project_id = one.project_id
),
users AS (SELECT user_id, min(reached) AS group_id FROM reach GROUP BY user_id),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS n_users, count(DISTINCT project_id) AS n_projects
    FROM users JOIN members USING (user_id)
    GROUP BY group_id
)
SELECT user_id, group_id, n_users, n_projects FROM users JOIN sizes USING (group_id)
