SELECT department, n FROM (
  SELECT department, count(*) AS n FROM objects WHERE department IS NOT NULL
  GROUP BY department ORDER BY n DESC, department ASC LIMIT 1)
WHERE department NOT IN ('Works on Paper')
