-- Stored profiles after replaying the committed batches in arrival order.
WITH lb AS (SELECT batch_id, arg_max(status, attempt) AS last_status, min(received_at) AS received_at
            FROM load_batches GROUP BY batch_id),
c AS (SELECT batch_id, row_number() OVER (ORDER BY received_at, batch_id) AS ord FROM lb WHERE last_status = 'committed'),
s AS (SELECT * EXCLUDE (rn, ord) FROM (
        SELECT u.*, c.ord, row_number() OVER (PARTITION BY u.user_id ORDER BY c.ord DESC, u.changed_at DESC, u.update_id DESC) AS rn
        FROM profile_updates u JOIN c USING (batch_id) WHERE u.user_id IS NOT NULL) WHERE rn = 1)
SELECT t.user_id,
       CASE WHEN s.user_id IS NOT NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN s.user_id IS NOT NULL THEN s.uuid ELSE t.uuid END AS uuid,
       CASE WHEN s.user_id IS NOT NULL THEN s.nationality ELSE t.nationality END AS nationality
FROM user_profiles t LEFT JOIN s ON t.user_id = s.user_id
UNION ALL
SELECT user_id, name, uuid, nationality FROM s
WHERE NOT EXISTS (SELECT 1 FROM user_profiles t WHERE t.user_id = s.user_id)
