-- Change totals per user, and how many of the changes came in batches that are not committed.
WITH c AS (SELECT batch_id FROM load_batches GROUP BY batch_id HAVING arg_max(status, attempt) = 'committed')
SELECT user_id, count(DISTINCT update_id) AS changes, count(DISTINCT update_id) FILTER (WHERE batch_id NOT IN (SELECT batch_id FROM c)) AS new_changes,
       min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at
FROM profile_updates WHERE user_id IS NOT NULL GROUP BY user_id
