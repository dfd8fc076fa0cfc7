WITH o AS (SELECT run_id, started_at, finished_at,
                  lead(started_at) OVER (ORDER BY started_at, run_id) AS next_start FROM fetch_runs)
SELECT run_id, 'bounds' AS reason FROM o WHERE finished_at IS NULL OR NOT (started_at < finished_at)
UNION ALL
SELECT run_id, 'overlap' FROM o WHERE next_start IS NOT NULL AND finished_at > next_start
