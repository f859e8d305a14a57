WITH spans AS (
    SELECT *, regexp_extract(
                  duration, '^P(?:(\d{1,9})D)?(?:T(?:(\d{1,9})H)?(?:(\d{1,9})M)?(?:(\d{1,9})S)?)?$',
                  ['d', 'h', 'm', 's']
              ) AS parts
    FROM {{current_entries}}
)
SELECT entry_id, workspace_id, user_id, project_id, billable, started_at, ended_at,
       date_diff('second', started_at, ended_at) AS seconds,
       CASE WHEN concat(parts.d, parts.h, parts.m, parts.s) <> '' AND duration NOT LIKE '%T'
            THEN concat('0', parts.d)::BIGINT * 86400 + concat('0', parts.h)::BIGINT * 3600
               + concat('0', parts.m)::BIGINT * 60 + concat('0', parts.s)::BIGINT
       END AS stated_seconds,
       started_at IS NOT NULL AND end_at IS NULL AS is_running
FROM {{parsed_spans}}
