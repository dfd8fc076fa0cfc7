WITH run AS (
  SELECT run_id, listing_id, sample_size FROM fetch_runs WHERE status <> 'succeeded'
  ORDER BY started_at DESC, run_id DESC LIMIT 1
), ranked AS (
  SELECT listing_id, page_no, object_ids,
         row_number() OVER (PARTITION BY listing_id, page_no ORDER BY fetched_at DESC, len(object_ids) DESC) AS rn
  FROM listing_pages WHERE http_status = 200 AND object_ids IS NOT NULL
), cells AS (
  SELECT listing_id, page_no, unnest(object_ids) AS object_id, unnest(range(len(object_ids))) AS idx
  FROM ranked WHERE rn = 1
), pos AS (
  SELECT listing_id, (row_number() OVER (PARTITION BY listing_id ORDER BY page_no, idx) - 1)::BIGINT AS pos, object_id
  FROM cells
), sample AS (
  SELECT r.run_id, p.object_id, min(p.pos) AS pos
  FROM pos p JOIN run r ON p.listing_id = r.listing_id
  WHERE r.sample_size IS NULL OR p.pos < r.sample_size
  GROUP BY r.run_id, p.object_id
), ok AS (
  SELECT DISTINCT run_id, object_id FROM api_responses
  WHERE http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
)
SELECT s.run_id, s.object_id, s.pos FROM sample s
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.run_id = s.run_id AND ok.object_id = s.object_id)
