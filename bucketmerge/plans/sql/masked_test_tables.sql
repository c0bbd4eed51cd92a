-- Both tables with stand-ins (seed 42) for user_id, name and uuid.
WITH k AS (SELECT user_id FROM user_profiles UNION SELECT user_id FROM profile_updates),
u AS (SELECT user_id, row_number() OVER (ORDER BY md5('42:user:' || user_id)) AS number FROM k WHERE user_id IS NOT NULL),
g AS (SELECT word, row_number() OVER (ORDER BY word_id) AS i FROM name_words WHERE kind = 'given'),
f AS (SELECT word, row_number() OVER (ORDER BY word_id) AS i FROM name_words WHERE kind = 'family'),
r AS (SELECT 'user_profiles' AS table_name, user_id, name, uuid, nationality, NULL AS update_id, NULL AS batch_id, NULL AS changed_at FROM user_profiles
      UNION ALL SELECT 'profile_updates', user_id, name, uuid, nationality, update_id, batch_id, changed_at FROM profile_updates),
h AS (SELECT *, md5('42:uuid:' || uuid) AS hu,
        ('0x' || substr(md5('42:given:' || name), 1, 8))::BIGINT % (SELECT count(*) FROM g) + 1 AS ng,
        ('0x' || substr(md5('42:family:' || name), 1, 8))::BIGINT % (SELECT count(*) FROM f) + 1 AS nf
      FROM r)
SELECT table_name, u.number AS user_id, g.word || ' ' || f.word AS name,
       substr(hu, 1, 8) || '-' || substr(hu, 9, 4) || '-4' || substr(hu, 14, 3) || '-8' || substr(hu, 18, 3) || '-' || substr(hu, 21, 12) AS uuid,
       nationality, update_id, batch_id, changed_at
FROM h LEFT JOIN u ON h.user_id = u.user_id LEFT JOIN g ON g.i = ng LEFT JOIN f ON f.i = nf
