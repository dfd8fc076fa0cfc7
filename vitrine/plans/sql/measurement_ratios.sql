WITH arrays AS (
  SELECT objectID, measurements FROM objects
  WHERE (CASE WHEN json_valid(measurements) THEN json_type(measurements) END) = 'ARRAY'
), elems AS (
  SELECT objectID, unnest(from_json(measurements, '["json"]')) AS e FROM arrays
), kept AS (
  SELECT objectID, e->>'elementName' AS name, e->>'elementDescription' AS descr, e->'elementMeasurements' AS m
  FROM elems
  WHERE e IS NOT NULL AND json_type(e) = 'OBJECT' AND json_type(e->'elementMeasurements') = 'OBJECT'
    AND len(json_keys(e->'elementMeasurements')) > 0
), g AS (
  SELECT objectID, name, descr, max(TRY_CAST(m->>'Depth' AS DOUBLE)) AS depth,
         max(TRY_CAST(m->>'Height' AS DOUBLE)) AS height, max(TRY_CAST(m->>'Width' AS DOUBLE)) AS width
  FROM kept GROUP BY objectID, name, descr
)
SELECT objectID AS object_id, name AS measurement_element_name, descr AS measurement_element_description,
       CASE WHEN width = 0 THEN NULL ELSE height / width END AS aspect_ratio,
       coalesce(height, 0) + coalesce(width, 0) + coalesce(depth, 0) AS dimension_sum
FROM g
