-- Stored profiles that some feed row refers to.
SELECT * FROM user_profiles t
WHERE EXISTS (SELECT 1 FROM profile_updates u WHERE u.user_id = t.user_id)
