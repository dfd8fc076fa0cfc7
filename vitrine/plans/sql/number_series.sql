SELECT generated_number::BIGINT AS generated_number
FROM range(1, (SELECT max(n) FROM (SELECT count(DISTINCT page_no) AS n FROM listing_pages GROUP BY listing_id)) + 1)
     t(generated_number)
