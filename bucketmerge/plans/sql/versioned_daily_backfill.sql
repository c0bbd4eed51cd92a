-- What upserting one event day after another does to the stored profiles.
WITH s AS (SELECT CAST(changed_at AT TIME ZONE 'UTC' AS date) AS day, user_id, (name, uuid, nationality) AS v FROM profile_updates WHERE user_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY changed_at DESC, update_id DESC) = 1),
p AS (SELECT *, lag(v) OVER w AS before, row_number() OVER w = 1 AS first FROM s WINDOW w AS (PARTITION BY user_id ORDER BY day)),
d AS (SELECT p.day, p.user_id, count(t.user_id) AS stored, any_value(p.first) AS first,
             CASE WHEN any_value(p.first) THEN count(*) FILTER (WHERE t.user_id IS NOT NULL AND p.v IS DISTINCT FROM (t.name, t.uuid, t.nationality))
                  WHEN any_value(p.v) IS DISTINCT FROM any_value(p.before) THEN greatest(count(t.user_id), 1) ELSE 0 END AS changed
      FROM p LEFT JOIN user_profiles t ON t.user_id = p.user_id GROUP BY p.day, p.user_id),
e AS (SELECT day, sum(CASE WHEN first THEN stored ELSE greatest(stored, 1) END) AS updated, sum(changed) AS changed, count(*) FILTER (WHERE first AND stored = 0) AS inserted FROM d GROUP BY day)
SELECT row_number() OVER (ORDER BY day) AS version, day, CAST(updated AS bigint) AS updated_rows, CAST(changed AS bigint) AS changed_rows, inserted AS inserted_rows,
       CAST((SELECT count(*) FROM user_profiles) + sum(inserted) OVER (ORDER BY day) AS bigint) AS table_rows
FROM e
