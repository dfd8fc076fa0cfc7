WITH ranked AS (
  SELECT listing_id, page_no, object_ids,
         row_number() OVER (PARTITION BY listing_id, page_no ORDER BY fetched_at DESC, len(object_ids) DESC) AS rn
  FROM listing_pages WHERE http_status = 200 AND object_ids IS NOT NULL AND listing_id = 1
), a AS (SELECT DISTINCT unnest(object_ids) AS object_id FROM ranked WHERE rn = 1),
b AS (SELECT DISTINCT objectID AS object_id FROM objects)
SELECT object_id, 'a_minus_b' AS which_diff FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT object_id, 'b_minus_a' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
