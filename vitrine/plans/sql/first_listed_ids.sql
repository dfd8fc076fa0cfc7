WITH ranked AS (
  SELECT listing_id, page_no, object_ids,
         row_number() OVER (PARTITION BY listing_id, page_no ORDER BY fetched_at DESC, len(object_ids) DESC) AS rn
  FROM listing_pages WHERE http_status = 200 AND object_ids IS NOT NULL
    AND listing_id = (SELECT max(listing_id) FROM listing_pages)
), cells AS (
  SELECT listing_id, page_no, unnest(object_ids) AS object_id, unnest(range(len(object_ids))) AS idx
  FROM ranked WHERE rn = 1
), pos AS (
  SELECT listing_id, (row_number() OVER (PARTITION BY listing_id ORDER BY page_no, idx) - 1)::BIGINT AS pos, object_id
  FROM cells
)
SELECT * FROM pos WHERE pos < 5000
