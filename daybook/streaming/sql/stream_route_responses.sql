SELECT load_day, run_no, verdict, count(*) AS n_responses, sum(n_bytes)::BIGINT AS n_bytes
FROM {{judged_responses}}
GROUP BY ALL
