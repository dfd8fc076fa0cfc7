WITH a AS (SELECT count(DISTINCT objectID) AS c FROM objects),
b AS (SELECT count(DISTINCT object_id) AS c FROM api_responses
      WHERE http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT')
SELECT a.c AS distinct_objects, b.c AS distinct_fetched FROM a, b WHERE a.c <> b.c
