-- Every write to the raw zone, with the day that its key names, if any.
SELECT *, try_cast(regexp_extract(object_key, '/(\d{4}-\d\d-\d\d)\.json$', 1) AS DATE) AS load_day
FROM raw_objects
