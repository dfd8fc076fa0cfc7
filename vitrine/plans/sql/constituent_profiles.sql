WITH arrays AS (
  SELECT objectID, objectBeginDate, objectEndDate, constituents FROM objects
  WHERE (CASE WHEN json_valid(constituents) THEN json_type(constituents) END) = 'ARRAY'
), elems AS (
  SELECT objectID, objectBeginDate, objectEndDate, unnest(from_json(constituents, '["json"]')) AS e FROM arrays
), entries AS (
  SELECT objectID, objectBeginDate, objectEndDate, e->>'constituentID' AS constituent_id,
         e->>'name' AS name, e->>'role' AS role
  FROM elems WHERE e IS NOT NULL AND json_type(e) = 'OBJECT' AND e->>'constituentID' IS NOT NULL
)
SELECT constituent_id, min(name) AS constituent_name, count(DISTINCT objectID) AS objects,
       list_sort(list_distinct(list(role) FILTER (WHERE role IS NOT NULL))) AS roles,
       min(objectBeginDate) AS first_year, max(objectEndDate) AS last_year
FROM entries GROUP BY constituent_id
