-- The stored profiles followed by the profile columns of every feed row.
SELECT user_id, name, uuid, nationality FROM user_profiles
UNION ALL
SELECT user_id, name, uuid, nationality FROM profile_updates
