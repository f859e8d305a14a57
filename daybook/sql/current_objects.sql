-- The last write of each key that names a day.
SELECT *
FROM {{dated_writes}}
WHERE load_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY put_id DESC) = 1
