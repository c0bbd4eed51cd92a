-- Counts of what an upsert of the latest changes does to the stored table.
WITH s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) AS rn FROM profile_updates WHERE user_id IS NOT NULL) WHERE rn = 1),
m AS (SELECT t.*, s.user_id AS s_key,
             (t.name IS DISTINCT FROM s.name OR t.uuid IS DISTINCT FROM s.uuid
              OR t.nationality IS DISTINCT FROM s.nationality) AS differs
      FROM user_profiles t LEFT JOIN s ON t.user_id = s.user_id),
c AS (SELECT (SELECT count(*) FROM user_profiles) AS target_rows,
       (SELECT count(*) FROM s) AS source_rows,
       (SELECT count(*) FROM m WHERE s_key IS NOT NULL) AS updated_rows,
       (SELECT count(*) FROM s WHERE user_id NOT IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL)) AS inserted_rows,
       (SELECT count(*) FROM m WHERE s_key IS NULL) AS kept_rows,
       (SELECT count(*) FROM m WHERE s_key IS NOT NULL AND differs) AS changed_rows)
SELECT target_rows, source_rows, updated_rows, inserted_rows, kept_rows,
       updated_rows + inserted_rows + kept_rows AS result_rows, changed_rows
FROM c
