-- Keys from 1 to the number of stored profile rows.
SELECT unnest(range(1, (SELECT count(*) FROM user_profiles) + 1)) AS user_id
