-- Seeded nationality drawn by weight (seed 42) for the distinct stored keys.
WITH k AS (SELECT DISTINCT user_id FROM user_profiles WHERE user_id IS NOT NULL),
c AS (SELECT nationality, nationality_id,
             sum(weight) OVER (ORDER BY nationality_id ROWS UNBOUNDED PRECEDING) AS cum,
             sum(weight) OVER () AS total,
             row_number() OVER (ORDER BY nationality_id DESC) AS from_end
      FROM nationality_list),
u AS (SELECT user_id, ('0x' || substr(md5('42:nationality:' || user_id), 1, 8))::BIGINT / 4294967296.0 AS u FROM k)
SELECT u.user_id,
       coalesce((SELECT c.nationality FROM c WHERE c.cum > u.u * c.total ORDER BY c.nationality_id LIMIT 1),
                (SELECT c.nationality FROM c WHERE c.from_end = 1)) AS nationality
FROM u
