-- The profile columns of every feed row.
SELECT user_id, name, uuid, nationality FROM profile_updates
