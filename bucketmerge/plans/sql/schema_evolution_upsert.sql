-- Stored profiles with the feed's columns after upserting each user's latest change.
WITH s AS (SELECT user_id, name, uuid, nationality, update_id, batch_id, changed_at FROM profile_updates WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT s.* FROM user_profiles t JOIN s ON t.user_id = s.user_id
UNION ALL SELECT t.*, NULL, NULL, NULL FROM user_profiles t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = t.user_id)
UNION ALL SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM user_profiles t WHERE t.user_id = s.user_id)
