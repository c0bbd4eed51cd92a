-- What bringing the stored profiles into line with every user's latest change does to each row.
WITH s AS (SELECT user_id, name, uuid, nationality FROM profile_updates WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT s.user_id, CASE WHEN (t.name, t.uuid, t.nationality) IS DISTINCT FROM (s.name, s.uuid, s.nationality) THEN 'update' ELSE 'unchanged' END AS action, s.name, s.uuid, s.nationality
FROM user_profiles t JOIN s ON t.user_id = s.user_id
UNION ALL SELECT user_id, 'delete', name, uuid, nationality FROM user_profiles t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = t.user_id)
UNION ALL SELECT user_id, 'insert', name, uuid, nationality FROM s WHERE NOT EXISTS (SELECT 1 FROM user_profiles t WHERE t.user_id = s.user_id)
