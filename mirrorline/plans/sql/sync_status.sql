WITH r AS (SELECT DISTINCT * FROM sync_run),
last_any AS (SELECT * FROM r ORDER BY started_at DESC, run_id DESC LIMIT 1),
last_fin AS (SELECT * FROM r WHERE ok IS NOT NULL ORDER BY started_at DESC, run_id DESC LIMIT 1)
SELECT 'ok' AS status, (SELECT max(started_at) FROM r) AS last_started_at,
    (SELECT count(DISTINCT run_id) FROM r WHERE ok) AS successes,
    (SELECT CASE WHEN NOT ok THEN error END FROM last_fin) AS last_error,
    (SELECT finished_at IS NULL FROM last_any) AS running
