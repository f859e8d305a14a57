SELECT workspace_id, user_id, load_day, run_no, page, verdict,
       CASE verdict WHEN 'http_error' THEN body WHEN 'empty_body' THEN 'No data found' END
           AS message,
       n_bytes
FROM {{judged_responses}}
