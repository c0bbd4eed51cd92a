-- Every raw feed row with the matching stored profiles.
SELECT u.update_id, u.user_id, t.name AS target_name, t.uuid AS target_uuid
FROM profile_updates u LEFT JOIN user_profiles t ON u.user_id = t.user_id
