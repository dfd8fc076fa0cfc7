WITH lists AS (
    SELECT "objectID", CASE WHEN json_valid("additionalImages") THEN "additionalImages"::JSON END AS images FROM objects
), elements AS (
    SELECT "objectID", unnest(CASE WHEN json_type(images) = 'ARRAY' THEN json_extract(images, '$[*]') END) AS image FROM lists
), shown AS (
    SELECT "objectID", "primaryImage" AS image_url, true AS is_primary FROM objects
    UNION ALL SELECT "objectID", json_extract_string(image, '$'), false FROM elements WHERE json_type(image) = 'VARCHAR'
)
SELECT image_url, min("objectID") AS object_id, count(DISTINCT "objectID") AS objects, bool_or(is_primary) AS is_primary
FROM shown WHERE image_url <> '' GROUP BY image_url
