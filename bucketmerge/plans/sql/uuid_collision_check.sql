-- UUIDs held by several users once case, dashes and outer space are ignored.
WITH p AS (SELECT DISTINCT replace(lower(trim(uuid)), '-', '') AS uuid_key, user_id
           FROM user_profiles WHERE uuid IS NOT NULL AND user_id IS NOT NULL)
SELECT uuid_key, count(*) AS users, min(user_id) AS min_user_id FROM p GROUP BY uuid_key HAVING count(*) >= 2
