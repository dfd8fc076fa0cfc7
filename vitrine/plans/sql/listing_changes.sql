WITH ranked AS (
  SELECT listing_id, page_no, object_ids,
         row_number() OVER (PARTITION BY listing_id, page_no ORDER BY fetched_at DESC, len(object_ids) DESC) AS rn
  FROM listing_pages WHERE http_status = 200 AND object_ids IS NOT NULL
), ids AS (
  SELECT DISTINCT listing_id, unnest(object_ids) AS object_id FROM ranked WHERE rn = 1
), o AS (SELECT object_id FROM ids WHERE listing_id = 1),
   n AS (SELECT object_id FROM ids WHERE listing_id = 2)
SELECT object_id, 'added' AS change FROM (SELECT object_id FROM n EXCEPT SELECT object_id FROM o)
UNION ALL
SELECT object_id, 'removed' AS change FROM (SELECT object_id FROM o EXCEPT SELECT object_id FROM n)
