-- Properties set on the stored profile table from the settings table.
SELECT setting AS property, value FROM table_settings
WHERE table_name = 'user_profiles' AND value IS NOT NULL
