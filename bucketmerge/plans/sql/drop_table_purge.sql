-- Tables left after dropping the staging copy.
SELECT 'user_profiles' AS table_name
