-- Change records of an upsert of the latest changes.
WITH s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) AS rn FROM profile_updates WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT s.user_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM user_profiles t WHERE t.user_id = s.user_id) THEN 'insert'
            WHEN EXISTS (SELECT 1 FROM user_profiles t WHERE t.user_id = s.user_id
                         AND (t.name IS DISTINCT FROM s.name OR t.uuid IS DISTINCT FROM s.uuid
                              OR t.nationality IS DISTINCT FROM s.nationality)) THEN 'update'
            ELSE 'unchanged' END AS change_type,
       s.name, s.uuid, s.nationality, s.update_id, s.changed_at
FROM s
