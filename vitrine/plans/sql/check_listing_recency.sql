SELECT listing_id, max(fetched_at) AS last_fetched FROM listing_pages
WHERE fetched_at <= TIMESTAMP '2026-07-01 00:00:00' GROUP BY listing_id
HAVING max(fetched_at) < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 120 DAY
