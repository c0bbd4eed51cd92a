-- Stored profiles plus the latest changes of users they lack.
WITH s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) AS rn FROM profile_updates WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT user_id, name, uuid, nationality FROM user_profiles
UNION ALL
SELECT user_id, name, uuid, nationality FROM s
WHERE NOT EXISTS (SELECT 1 FROM user_profiles t WHERE t.user_id = s.user_id)
