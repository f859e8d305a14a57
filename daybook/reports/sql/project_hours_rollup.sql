SELECT CASE grouping(workspace_id, project_id, month_start)
           WHEN 0 THEN 'month' WHEN 1 THEN 'project' WHEN 3 THEN 'workspace' ELSE 'total'
       END AS level,
       workspace_id, project_id, month_start, count(*) AS n_entries,
       count(DISTINCT user_id) AS n_users, sum(seconds)::BIGINT AS total_seconds,
       coalesce(sum(seconds) FILTER (billable), 0)::BIGINT AS billable_seconds
FROM (SELECT *, date_trunc('month', work_day)::DATE AS month_start FROM {{timed_entries}})
GROUP BY ROLLUP (workspace_id, project_id, month_start)
HAVING count(*) > 0
