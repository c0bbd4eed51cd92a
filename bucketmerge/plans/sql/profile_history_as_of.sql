-- The profile version valid at 2026-10-15 00:00 UTC beside every stored row.
WITH h AS (SELECT *, lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at, update_id) AS valid_to
           FROM (SELECT DISTINCT * FROM profile_updates WHERE user_id IS NOT NULL)),
v AS (SELECT * FROM h WHERE changed_at <= TIMESTAMPTZ '2026-10-15 00:00:00+00' AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-10-15 00:00:00+00'))
SELECT coalesce(t.user_id, v.user_id) AS user_id,
       CASE WHEN v.user_id IS NULL THEN 'kept' WHEN t.present IS NULL THEN 'inserted' ELSE 'updated' END AS origin,
       v.update_id, v.changed_at AS valid_from, v.valid_to, v.name, v.uuid, v.nationality,
       t.name AS stored_name, t.uuid AS stored_uuid, t.nationality AS stored_nationality
FROM (SELECT *, true AS present FROM user_profiles) t FULL JOIN v ON t.user_id = v.user_id
