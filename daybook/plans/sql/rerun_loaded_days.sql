WITH loaded AS {{loaded_rows}}
SELECT load_day, CASE WHEN corrupt_line IS NULL THEN 'fetched' ELSE 'corrupt' END AS origin,
       entry_id, description, end_at
FROM loaded
UNION ALL
SELECT load_day, 'stored', entry_id, description, span.end_at
FROM time_entries ANTI JOIN loaded USING (load_day)
