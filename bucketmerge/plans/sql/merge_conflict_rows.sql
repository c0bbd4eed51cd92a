-- Raw feed rows of stored keys that more than one feed row would update.
WITH c AS (SELECT user_id, count(*) AS source_rows FROM profile_updates
           WHERE user_id IS NOT NULL AND user_id IN (SELECT user_id FROM user_profiles)
           GROUP BY user_id HAVING count(*) > 1)
SELECT u.update_id, u.batch_id, u.user_id, u.changed_at, c.source_rows
FROM profile_updates u JOIN c USING (user_id)
