WITH arrays AS (
  SELECT objectID, tags FROM objects WHERE (CASE WHEN json_valid(tags) THEN json_type(tags) END) = 'ARRAY'
), elems AS (SELECT objectID, unnest(from_json(tags, '["json"]')) AS e FROM arrays)
SELECT DISTINCT objectID AS object_id, e->>'term' AS term, e->>'AAT_URL' AS aat_url, e->>'Wikidata_URL' AS wikidata_url
FROM elems WHERE e IS NOT NULL AND json_type(e) = 'OBJECT'
