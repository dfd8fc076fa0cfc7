WITH arrays AS (
  SELECT objectID, constituents FROM objects
  WHERE (CASE WHEN json_valid(constituents) THEN json_type(constituents) END) = 'ARRAY'
), elems AS (SELECT unnest(from_json(constituents, '["json"]')) AS e FROM arrays),
names AS (
  SELECT DISTINCT e->>'constituentID' AS constituent_id, e->>'name' AS name FROM elems
  WHERE e IS NOT NULL AND json_type(e) = 'OBJECT' AND e->>'constituentID' IS NOT NULL AND e->>'name' IS NOT NULL
)
SELECT constituent_id, list_sort(list(name)) AS names, count(*) AS n_names FROM names
GROUP BY constituent_id HAVING count(*) > 1
