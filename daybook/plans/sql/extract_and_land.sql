SELECT workspace_id, user_id, load_day, page, run_no, n_bytes, sha256(body) AS body_sha256
FROM {{passing_responses}}
QUALIFY run_no = max(run_no) OVER (PARTITION BY load_day)
