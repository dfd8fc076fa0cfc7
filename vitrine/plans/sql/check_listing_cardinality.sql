WITH ranked AS (
  SELECT listing_id, page_no, object_ids,
         row_number() OVER (PARTITION BY listing_id, page_no ORDER BY fetched_at DESC, len(object_ids) DESC) AS rn
  FROM listing_pages WHERE http_status = 200 AND object_ids IS NOT NULL AND listing_id = 1
), a AS (SELECT object_id, count(*) AS n FROM (SELECT unnest(object_ids) AS object_id FROM ranked WHERE rn = 1)
         GROUP BY object_id),
b AS (SELECT objectID AS object_id, count(*) AS n FROM objects GROUP BY objectID)
SELECT object_id, n, 'a_minus_b' AS which_diff FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT object_id, n, 'b_minus_a' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
