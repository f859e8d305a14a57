SELECT load_day, run_no, count(*) AS n_rows, count(corrupt_line) AS n_corrupt
FROM {{loaded_rows}}
GROUP BY ALL
