-- Stored profiles that no feed row refers to, null keys included.
SELECT * FROM user_profiles t
WHERE NOT EXISTS (SELECT 1 FROM profile_updates u WHERE u.user_id = t.user_id)
