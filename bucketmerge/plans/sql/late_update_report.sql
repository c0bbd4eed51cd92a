-- Per batch: arrival, messages, greatest lag and messages over a day late.
WITH m AS (SELECT DISTINCT update_id, batch_id, changed_at FROM profile_updates),
r AS (SELECT batch_id, min(received_at) AS received_at FROM load_batches GROUP BY batch_id),
l AS (SELECT m.batch_id, r.received_at,
             floor((epoch_us(r.received_at) - epoch_us(m.changed_at)) / 1000000.0)::BIGINT AS lag
      FROM m LEFT JOIN r USING (batch_id))
SELECT batch_id, any_value(received_at) AS received_at, count(*) AS updates,
       max(lag) AS max_lag_seconds, count(*) FILTER (WHERE lag > 86400) AS late_updates
FROM l GROUP BY batch_id
