-- Rows, nulls and exact distinct values of every column of both tables.
SELECT 'user_profiles' AS table_name, c.column_name, count(*) AS rows,
       count(*) - count(c.v) AS nulls, count(DISTINCT c.v) AS distinct_values
FROM user_profiles, LATERAL (VALUES ('user_id', CAST(user_id AS VARCHAR)), ('name', name), ('uuid', uuid), ('nationality', nationality)) c(column_name, v)
GROUP BY c.column_name
UNION ALL
SELECT 'profile_updates', c.column_name, count(*), count(*) - count(c.v), count(DISTINCT c.v)
FROM profile_updates, LATERAL (VALUES ('update_id', CAST(update_id AS VARCHAR)), ('batch_id', CAST(batch_id AS VARCHAR)),
  ('user_id', CAST(user_id AS VARCHAR)), ('name', name), ('uuid', uuid), ('nationality', nationality),
  ('changed_at', CAST(epoch_us(changed_at) AS VARCHAR))) c(column_name, v)
GROUP BY c.column_name
