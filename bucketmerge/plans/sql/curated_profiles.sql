-- One row per user in canonical text; users whose candidates still differ are left out.
WITH latest AS (SELECT user_id, name, uuid, nationality FROM profile_updates WHERE user_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1),
c AS (SELECT * FROM latest UNION ALL
      SELECT * FROM user_profiles t WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM latest l WHERE l.user_id = t.user_id)),
n AS (SELECT lower(nationality) AS k, arg_min(nationality, nationality_id) AS nationality FROM nationality_list GROUP BY 1),
u AS (SELECT user_id, nullif(trim(regexp_replace(nfc_normalize(name), '\s+', ' ', 'g')), '') AS name,
             regexp_replace(lower(trim(uuid)), '^([0-9a-f]{8})([0-9a-f]{4})([0-9a-f]{4})([0-9a-f]{4})([0-9a-f]{12})$', '\1-\2-\3-\4-\5') AS uuid,
             lower(trim(c.nationality)) AS k FROM c),
s AS (SELECT DISTINCT user_id, name,
             CASE WHEN regexp_full_match(uuid, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN uuid END AS uuid, n.nationality
      FROM u LEFT JOIN n ON u.k = n.k)
SELECT * FROM s QUALIFY count(*) OVER (PARTITION BY user_id) = 1
