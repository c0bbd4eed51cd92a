-- Per logged batch: attempts, outcome, timing and feed rows.
WITH f AS (SELECT batch_id, count(*) AS feed_rows, count(DISTINCT update_id) AS feed_updates
           FROM profile_updates GROUP BY batch_id)
SELECT l.batch_id, count(*) AS attempts, bool_or(status = 'committed') AS committed,
       arg_max(status, attempt) AS final_status, min(started_at) AS first_started_at,
       max(finished_at) AS last_finished_at, count(*) > 1 AS retried,
       coalesce(any_value(f.feed_rows), 0) AS feed_rows, coalesce(any_value(f.feed_updates), 0) AS feed_updates
FROM load_batches l LEFT JOIN f USING (batch_id) GROUP BY l.batch_id
