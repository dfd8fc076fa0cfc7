WITH names AS (SELECT DISTINCT displayName AS v FROM departments WHERE displayName IS NOT NULL),
obs AS (SELECT DISTINCT department AS v FROM objects)
SELECT v AS department, 'not_in_set' AS direction FROM obs WHERE v IS NULL OR v NOT IN (SELECT v FROM names)
UNION ALL
SELECT v, 'not_observed' FROM names WHERE v NOT IN (SELECT v FROM obs WHERE v IS NOT NULL)
