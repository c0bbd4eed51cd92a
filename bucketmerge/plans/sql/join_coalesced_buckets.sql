-- Inner join of the profiles and the latest changes on user_id.
WITH s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) AS rn FROM profile_updates WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT t.user_id, t.uuid AS target_uuid, s.uuid AS source_uuid
FROM user_profiles t JOIN s ON t.user_id = s.user_id
