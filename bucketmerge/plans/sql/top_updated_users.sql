-- The ten users with the most distinct messages, ties by smaller id.
WITH c AS (SELECT user_id, count(DISTINCT update_id) AS updates FROM profile_updates
           WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY updates DESC, user_id) AS INTEGER) AS rank, user_id, updates
FROM c ORDER BY updates DESC, user_id LIMIT 10
