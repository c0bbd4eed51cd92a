-- Each message once with its number of copies.
SELECT update_id, batch_id, user_id, name, uuid, nationality, changed_at, count(*) AS copies
FROM profile_updates
GROUP BY ALL
