SELECT workspace_id, work_day, count(*) AS n_entries, sum(seconds)::BIGINT AS total_seconds,
       coalesce(sum(seconds) FILTER (billable), 0)::BIGINT AS billable_seconds
FROM {{timed_entries}}
GROUP BY ALL
