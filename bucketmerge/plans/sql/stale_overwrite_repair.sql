-- Users whose last applied change is older than their latest one, with the values to restore.
WITH o AS (SELECT batch_id, min(received_at) AS received_at FROM load_batches GROUP BY batch_id),
u AS (SELECT u.*, o.received_at FROM profile_updates u LEFT JOIN o USING (batch_id) WHERE user_id IS NOT NULL),
a AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC NULLS LAST, batch_id DESC, changed_at DESC, update_id DESC) = 1),
l AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT user_id, a.update_id AS applied_update_id, a.changed_at AS applied_changed_at, l.update_id AS latest_update_id, l.changed_at AS latest_changed_at, l.name, l.uuid, l.nationality
FROM a JOIN l USING (user_id) WHERE a.update_id <> l.update_id
