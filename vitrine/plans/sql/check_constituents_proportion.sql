SELECT department, proportion FROM (
  SELECT department, count(constituents)::DOUBLE / count(*) AS proportion FROM objects GROUP BY department)
WHERE proportion < 0.5 OR proportion > 1
