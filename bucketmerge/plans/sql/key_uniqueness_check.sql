-- Keys stored more than once, with their number of distinct versions.
SELECT user_id, count(*) AS rows,
       count(DISTINCT (coalesce(name, chr(0)), coalesce(uuid, chr(0)), coalesce(nationality, chr(0)),
                       name IS NULL, uuid IS NULL, nationality IS NULL)) AS versions
FROM user_profiles WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
