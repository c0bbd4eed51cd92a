-- Per batch: rows, messages, copies, keyless rows, users, existing and new users.
SELECT batch_id, count(*) AS rows, count(DISTINCT update_id) AS updates,
       count(*) - count(DISTINCT update_id) AS copies,
       count(*) FILTER (WHERE user_id IS NULL) AS null_key_rows,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT user_id FROM user_profiles)) AS existing_users,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT user_id FROM user_profiles)) AS new_users
FROM profile_updates GROUP BY batch_id
