-- Stored keys that more than one raw feed row would update.
SELECT user_id, count(*) AS source_rows
FROM profile_updates
WHERE user_id IS NOT NULL AND user_id IN (SELECT user_id FROM user_profiles)
GROUP BY user_id HAVING count(*) > 1
