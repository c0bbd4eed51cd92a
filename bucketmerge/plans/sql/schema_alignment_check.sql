-- Column comparison of the feed (source) and the profile table (target).
SELECT * FROM (VALUES
  ('user_id', 'bigint', 'bigint', 'match'), ('name', 'string', 'string', 'match'),
  ('uuid', 'string', 'string', 'match'), ('nationality', 'string', 'string', 'match'),
  ('update_id', NULL, 'bigint', 'extra_in_source'), ('batch_id', NULL, 'bigint', 'extra_in_source'),
  ('changed_at', NULL, 'timestamp', 'extra_in_source')) AS v(column_name, target_type, source_type, status)
