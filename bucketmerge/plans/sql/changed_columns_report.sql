-- Which columns of each matched stored row an upsert changes.
WITH s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) AS rn FROM profile_updates WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT t.user_id, t.name IS DISTINCT FROM s.name AS name_changed,
       t.uuid IS DISTINCT FROM s.uuid AS uuid_changed,
       t.nationality IS DISTINCT FROM s.nationality AS nationality_changed
FROM user_profiles t JOIN s ON t.user_id = s.user_id
