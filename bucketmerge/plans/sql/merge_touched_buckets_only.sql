-- Stored profiles after upserting the latest change of user 1000 only.
WITH s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) AS rn FROM profile_updates WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT t.user_id,
       CASE WHEN s.user_id IS NOT NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN s.user_id IS NOT NULL THEN s.uuid ELSE t.uuid END AS uuid,
       CASE WHEN s.user_id IS NOT NULL THEN s.nationality ELSE t.nationality END AS nationality
FROM user_profiles t LEFT JOIN (SELECT * FROM s WHERE user_id = 1000) s ON t.user_id = s.user_id
UNION ALL
SELECT user_id, name, uuid, nationality FROM s
WHERE user_id = 1000 AND NOT EXISTS (SELECT 1 FROM user_profiles t WHERE t.user_id = s.user_id)
