-- Every value that a change alters, compared with the user's previous change or, for the first one, its stored row.
WITH m AS (SELECT DISTINCT * FROM profile_updates WHERE user_id IS NOT NULL),
s AS (SELECT user_id,
        CASE WHEN count(name) = count(*) AND min(name) = max(name) THEN min(name) END AS name,
        CASE WHEN count(uuid) = count(*) AND min(uuid) = max(uuid) THEN min(uuid) END AS uuid,
        CASE WHEN count(nationality) = count(*) AND min(nationality) = max(nationality) THEN min(nationality) END AS nationality
      FROM user_profiles GROUP BY user_id),
p AS (SELECT m.*, row_number() OVER w AS i, lag(name) OVER w AS ln, lag(uuid) OVER w AS lu, lag(nationality) OVER w AS la
      FROM m WINDOW w AS (PARTITION BY user_id ORDER BY changed_at, update_id)),
o AS (SELECT p.*, CASE WHEN i = 1 THEN s.name ELSE ln END AS old_name, CASE WHEN i = 1 THEN s.uuid ELSE lu END AS old_uuid,
        CASE WHEN i = 1 THEN s.nationality ELSE la END AS old_nationality
      FROM p LEFT JOIN s ON p.user_id = s.user_id)
SELECT update_id, user_id, changed_at, 'name' AS column_name, old_name AS old_value, name AS new_value FROM o WHERE old_name IS DISTINCT FROM name
UNION ALL SELECT update_id, user_id, changed_at, 'uuid', old_uuid, uuid FROM o WHERE old_uuid IS DISTINCT FROM uuid
UNION ALL SELECT update_id, user_id, changed_at, 'nationality', old_nationality, nationality FROM o WHERE old_nationality IS DISTINCT FROM nationality
