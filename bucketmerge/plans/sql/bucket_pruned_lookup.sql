-- Stored profiles of the users changed on 2026-10-01 (UTC).
SELECT * FROM user_profiles t
WHERE t.user_id IN (SELECT user_id FROM profile_updates
                    WHERE user_id IS NOT NULL
                      AND changed_at >= TIMESTAMPTZ '2026-10-01 00:00:00+00'
                      AND changed_at < TIMESTAMPTZ '2026-10-02 00:00:00+00')
