-- Share of stored rows per list nationality, unknown and missing pooled as null.
WITH c AS (SELECT (SELECT n.nationality FROM nationality_list n
                   WHERE lower(n.nationality) = lower(trim(p.nationality)) ORDER BY n.nationality_id LIMIT 1) AS nationality
           FROM user_profiles p),
cats AS (SELECT DISTINCT nationality FROM nationality_list UNION ALL SELECT NULL),
counted AS (SELECT nationality, count(*) AS rows FROM c GROUP BY nationality)
SELECT cats.nationality, coalesce(counted.rows, 0) AS rows,
       coalesce(counted.rows, 0) / (SELECT count(*) FROM user_profiles) AS share
FROM cats LEFT JOIN counted ON counted.nationality IS NOT DISTINCT FROM cats.nationality
