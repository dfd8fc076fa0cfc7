SELECT run_id, status, listing_id FROM fetch_runs
WHERE NOT coalesce((status, listing_id) IN (('succeeded', 1), ('succeeded', 2), ('failed', 1), ('failed', 2)), false)
