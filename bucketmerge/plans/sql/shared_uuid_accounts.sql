-- Accounts that have held the same UUID, directly or through others, with the smallest user_id of their group.
WITH RECURSIVE h AS (
  SELECT DISTINCT user_id, replace(lower(trim(uuid)), '-', '') AS u
  FROM (SELECT user_id, uuid FROM user_profiles UNION ALL SELECT user_id, uuid FROM profile_updates)
  WHERE user_id IS NOT NULL AND regexp_full_match(replace(lower(trim(uuid)), '-', ''), '[0-9a-f]{32}')),
l AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM h a JOIN h b ON a.u = b.u),
r(a, b) AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
g AS (SELECT a AS user_id, min(b) AS group_id FROM r GROUP BY a)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_users
FROM g QUALIFY count(*) OVER (PARTITION BY group_id) > 1
