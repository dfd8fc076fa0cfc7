WITH ok AS (
  SELECT response_id, object_id, requested_at, body FROM api_responses
  WHERE http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY requested_at DESC, response_id DESC) AS rn FROM ok
), r AS (
  SELECT trim(json_extract_string(body, '$.department'), ' ') AS department,
         coalesce(json_type(body, '$.isPublicDomain') = 'BOOLEAN'
                  AND json_extract(body, '$.isPublicDomain')::BOOLEAN, false) AS pd,
         coalesce(json_type(body, '$.isHighlight') = 'BOOLEAN'
                  AND json_extract(body, '$.isHighlight')::BOOLEAN, false) AS hl,
         json_extract_string(body, '$.primaryImage') AS img
  FROM latest WHERE rn = 1
)
SELECT department, count(*) AS objects, avg(pd::INTEGER)::DOUBLE AS public_domain_share,
       count(*) FILTER (WHERE hl) AS highlights,
       count(*) FILTER (WHERE img IS NOT NULL AND img <> '') AS with_image
FROM r GROUP BY department
