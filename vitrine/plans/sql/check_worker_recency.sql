SELECT worker, max(started_at) AS last_started FROM fetch_runs WHERE worker IS NOT NULL GROUP BY worker
HAVING max(started_at) < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY
