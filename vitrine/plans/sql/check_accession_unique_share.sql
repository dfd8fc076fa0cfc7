SELECT proportion FROM (
  SELECT count(DISTINCT accessionNumber)::DOUBLE / count(accessionNumber) AS proportion FROM objects)
WHERE proportion < 0.99 OR proportion > 1
