-- Columns of the new, empty profile table.
SELECT * FROM (VALUES (1, 'user_id', 'bigint'), (2, 'name', 'string'), (3, 'uuid', 'string'),
  (4, 'nationality', 'string')) AS v(position, column_name, data_type)
