-- Seeded name (seed 42) for the distinct stored keys.
WITH k AS (SELECT DISTINCT user_id FROM user_profiles WHERE user_id IS NOT NULL),
g AS (SELECT word, row_number() OVER (ORDER BY word_id) AS i FROM name_words WHERE kind = 'given'),
f AS (SELECT word, row_number() OVER (ORDER BY word_id) AS i FROM name_words WHERE kind = 'family'),
n AS (SELECT nationality, row_number() OVER (ORDER BY nationality_id) AS i FROM nationality_list),
h AS (SELECT user_id,
        md5('42:uuid:' || user_id) AS hu,
        ('0x' || substr(md5('42:given:' || user_id), 1, 8))::BIGINT AS ng,
        ('0x' || substr(md5('42:family:' || user_id), 1, 8))::BIGINT AS nf,
        ('0x' || substr(md5('42:nationality:' || user_id), 1, 8))::BIGINT AS nn
      FROM k),
gen AS (SELECT h.user_id,
        g.word || ' ' || f.word AS name,
        substr(hu, 1, 8) || '-' || substr(hu, 9, 4) || '-4' || substr(hu, 14, 3) || '-8' || substr(hu, 18, 3) || '-' || substr(hu, 21, 12) AS uuid,
        n.nationality
      FROM h
      JOIN g ON g.i = h.ng % (SELECT count(*) FROM g) + 1
      JOIN f ON f.i = h.nf % (SELECT count(*) FROM f) + 1
      JOIN n ON n.i = h.nn % (SELECT count(*) FROM n) + 1)
SELECT user_id, name FROM gen
