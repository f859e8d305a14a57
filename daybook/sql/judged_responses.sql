-- Each distinct response with the load's verdict.
SELECT DISTINCT *,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN coalesce(body, '') = '' THEN 'empty_body'
            ELSE 'ok' END AS verdict,
       coalesce(strlen(body), 0) AS n_bytes
FROM api_responses
