-- Validity history: one version per distinct message with a key.
WITH v AS (SELECT DISTINCT update_id, user_id, name, uuid, nationality, changed_at
           FROM profile_updates WHERE user_id IS NOT NULL)
SELECT update_id, user_id, name, uuid, nationality, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY user_id ORDER BY changed_at, update_id)
