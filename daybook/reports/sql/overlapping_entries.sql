WITH entries AS {{timed_entries}}
SELECT one.entry_id, one.user_id, count(*) AS n_overlaps
FROM entries AS one
JOIN entries AS other
  ON one.user_id = other.user_id AND one.entry_id <> other.entry_id
 AND one.started_at < other.ended_at AND other.started_at < one.ended_at
GROUP BY ALL
