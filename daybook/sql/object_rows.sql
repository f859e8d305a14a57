-- The rows of the raw zone's current objects.
WITH bodies AS {{current_objects}}
SELECT * FROM {{rows_of_bodies}}
