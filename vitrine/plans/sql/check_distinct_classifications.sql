SELECT department, count(DISTINCT classification) AS distinct_classifications FROM objects
GROUP BY department HAVING count(DISTINCT classification) > 4
