-- Distinct failing messages with the first failed check.
WITH m AS (SELECT DISTINCT update_id, batch_id, user_id, uuid, nationality FROM profile_updates),
r AS (SELECT *, CASE
        WHEN user_id IS NULL THEN 'null_user_id'
        WHEN uuid IS NOT NULL AND NOT regexp_full_match(uuid, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}') THEN 'bad_uuid'
        WHEN nationality IS NOT NULL AND lower(trim(nationality)) NOT IN (SELECT lower(nationality) FROM nationality_list) THEN 'unknown_nationality'
      END AS reason FROM m)
SELECT update_id, batch_id, user_id, reason FROM r WHERE reason IS NOT NULL
