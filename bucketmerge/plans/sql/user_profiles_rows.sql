-- The stored profile rows as they are.
SELECT user_id, name, uuid, nationality FROM user_profiles
