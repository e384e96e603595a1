WITH kept AS (
  SELECT DISTINCT run_id, started_at FROM sync_run WHERE ok ORDER BY started_at DESC, run_id DESC LIMIT 5
)
SELECT folder, run_id, created_at, bytes
FROM run_folder
WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM kept)
  AND created_at < (SELECT min(started_at) FROM kept HAVING count(*) = 5)
