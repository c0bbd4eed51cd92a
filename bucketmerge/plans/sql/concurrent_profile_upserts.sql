-- Stored profiles after a backfill of the committed batches and then a load of all others.
WITH c AS (SELECT batch_id FROM load_batches GROUP BY batch_id HAVING arg_max(status, attempt) = 'committed'),
b AS (SELECT * FROM profile_updates WHERE user_id IS NOT NULL AND batch_id IN (SELECT batch_id FROM c) QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1),
l AS (SELECT * FROM profile_updates WHERE user_id IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM c) QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1),
s AS (SELECT user_id, name, uuid, nationality FROM l UNION ALL
      SELECT user_id, name, uuid, nationality FROM b WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.user_id = b.user_id))
SELECT s.* FROM user_profiles t JOIN s ON t.user_id = s.user_id
UNION ALL SELECT * FROM user_profiles t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = t.user_id)
UNION ALL SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM user_profiles t WHERE t.user_id = s.user_id)
