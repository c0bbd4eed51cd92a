-- Batches whose latest attempt is not committed, with the next attempt.
SELECT batch_id, max(attempt) AS last_attempt, arg_max(status, attempt) AS last_status,
       max(attempt) + 1 AS next_attempt, min(received_at) AS received_at
FROM load_batches GROUP BY batch_id
HAVING arg_max(status, attempt) IS DISTINCT FROM 'committed'
