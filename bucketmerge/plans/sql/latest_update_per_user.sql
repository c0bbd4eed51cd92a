-- Each user's latest change: greatest changed_at, then greatest update_id.
SELECT user_id, update_id, batch_id, name, uuid, nationality, changed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) AS rn
  FROM profile_updates WHERE user_id IS NOT NULL)
WHERE rn = 1
