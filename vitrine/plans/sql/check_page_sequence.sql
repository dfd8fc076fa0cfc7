WITH p AS (SELECT DISTINCT listing_id, page_no FROM listing_pages WHERE http_status = 200),
l AS (SELECT listing_id, page_no, lag(page_no) OVER (PARTITION BY listing_id ORDER BY page_no) AS previous_page_no FROM p)
SELECT listing_id, page_no, previous_page_no FROM l WHERE previous_page_no IS NOT NULL AND page_no <> previous_page_no + 1
