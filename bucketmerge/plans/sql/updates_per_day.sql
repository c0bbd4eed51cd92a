-- Messages, users and keyless messages per UTC day of event time.
WITH m AS (SELECT DISTINCT update_id, user_id, changed_at FROM profile_updates)
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, count(*) AS updates,
       count(DISTINCT user_id) AS users, count(*) FILTER (WHERE user_id IS NULL) AS null_key_updates
FROM m GROUP BY 1
