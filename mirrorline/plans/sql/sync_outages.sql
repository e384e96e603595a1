WITH runs AS (SELECT DISTINCT * FROM sync_run),
numbered AS (
    SELECT *, count(*) FILTER (WHERE ok) OVER (ORDER BY started_at, run_id) AS successes,
        row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS from_end
    FROM runs
),
outage AS (
    SELECT successes, arg_min(run_id, (started_at, run_id)) AS first_run_id, min(started_at) AS started_at,
        count(*) FILTER (WHERE ok IS NOT NULL) AS failed_runs, count(*) FILTER (WHERE ok IS NULL) AS crashed_runs,
        coalesce(list(DISTINCT error ORDER BY error) FILTER (WHERE error IS NOT NULL), []) AS errors
    FROM numbered
    WHERE ok IS NOT TRUE AND NOT (from_end = 1 AND finished_at IS NULL)
    GROUP BY successes
)
SELECT o.first_run_id, o.started_at, s.finished_at AS recovered_at, o.failed_runs, o.crashed_runs, o.errors
FROM outage o LEFT JOIN numbered s ON s.ok AND s.successes = o.successes + 1
