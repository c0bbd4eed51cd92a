-- Full outer join of the stored profiles and the latest change of user 1000.
WITH s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) AS rn FROM profile_updates WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT coalesce(t.user_id, s.user_id) AS user_id, t.uuid AS target_uuid, s.uuid AS source_uuid
FROM user_profiles t FULL JOIN (SELECT * FROM s WHERE user_id = 1000) s ON t.user_id = s.user_id
