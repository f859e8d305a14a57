WITH requests AS (
    SELECT workspace_id, user_id, load_day, list(DISTINCT entry_id ORDER BY entry_id) AS ids
    FROM time_entries
    GROUP BY ALL
)
SELECT workspace_id, user_id, load_day, page_size, least(len(ids), page_size) AS n_received,
       len(ids) - n_received AS n_lost, ids[n_received] AS last_entry_id
FROM (SELECT *, unnest([1000, 5]) AS page_size FROM requests)
