WITH ranked AS (
  SELECT listing_id, page_no, object_ids,
         row_number() OVER (PARTITION BY listing_id, page_no ORDER BY fetched_at DESC, len(object_ids) DESC) AS rn
  FROM listing_pages WHERE http_status = 200 AND object_ids IS NOT NULL
), bad AS (
  SELECT DISTINCT listing_id FROM (
    SELECT listing_id, page_no, max(CASE WHEN http_status = 200 AND object_ids IS NOT NULL THEN 1 ELSE 0 END) AS ok
    FROM listing_pages GROUP BY listing_id, page_no) t WHERE ok = 0
), cells AS (
  SELECT listing_id, page_no, unnest(object_ids) AS object_id, unnest(range(len(object_ids))) AS idx
  FROM ranked WHERE rn = 1 AND listing_id NOT IN (SELECT listing_id FROM bad)
), pos AS (
  SELECT listing_id, (row_number() OVER (PARTITION BY listing_id ORDER BY page_no, idx) - 1)::BIGINT AS pos, object_id
  FROM cells
), l AS (SELECT *, lag(object_id) OVER (PARTITION BY listing_id ORDER BY pos) AS previous_object_id FROM pos)
SELECT listing_id, pos, object_id, previous_object_id FROM l
WHERE previous_object_id IS NOT NULL AND object_id <= previous_object_id
