SELECT listing_id, count(*) AS failed_pages, min(page_no) AS first_failed_page FROM (
  SELECT listing_id, page_no, max(CASE WHEN http_status = 200 AND object_ids IS NOT NULL THEN 1 ELSE 0 END) AS ok
  FROM listing_pages GROUP BY listing_id, page_no) WHERE ok = 0 GROUP BY listing_id
