-- Messages passed on by a stream with a 24-hour watermark, each once.
WITH lb AS (SELECT batch_id, min(received_at) AS r FROM load_batches GROUP BY batch_id),
b AS (SELECT batch_id, row_number() OVER (ORDER BY r NULLS LAST, batch_id) AS ord
      FROM (SELECT DISTINCT batch_id FROM profile_updates) LEFT JOIN lb USING (batch_id)),
mx AS (SELECT b.ord, max(u.changed_at) AS m FROM profile_updates u JOIN b USING (batch_id) GROUP BY b.ord),
wm AS (SELECT ord, max(m) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 24 HOUR AS wm FROM mx),
kept AS (SELECT DISTINCT u.update_id, u.batch_id, u.user_id, u.name, u.uuid, u.nationality, u.changed_at
         FROM profile_updates u JOIN b USING (batch_id) JOIN wm USING (ord)
         WHERE wm.wm IS NULL OR u.changed_at >= wm.wm)
SELECT update_id, batch_id, user_id, changed_at FROM kept
