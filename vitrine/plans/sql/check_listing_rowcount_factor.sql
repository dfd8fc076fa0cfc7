WITH ranked AS (
  SELECT listing_id, page_no, object_ids,
         row_number() OVER (PARTITION BY listing_id, page_no ORDER BY fetched_at DESC, len(object_ids) DESC) AS rn
  FROM listing_pages WHERE http_status = 200 AND object_ids IS NOT NULL
), bad AS (
  SELECT DISTINCT listing_id FROM (
    SELECT listing_id, page_no, max(CASE WHEN http_status = 200 AND object_ids IS NOT NULL THEN 1 ELSE 0 END) AS ok
    FROM listing_pages GROUP BY listing_id, page_no) t WHERE ok = 0
), c AS (SELECT listing_id, sum(len(object_ids)) AS n FROM ranked WHERE rn = 1
         AND listing_id NOT IN (SELECT listing_id FROM bad) GROUP BY listing_id)
SELECT c1 AS count_1, c2 AS count_2, c2 - c1 AS difference FROM (
  SELECT coalesce((SELECT n FROM c WHERE listing_id = 1), 0)::BIGINT AS c1,
         coalesce((SELECT n FROM c WHERE listing_id = 2), 0)::BIGINT AS c2) WHERE c1 <> c2
