SELECT lower(culture) AS culture_lower, count(DISTINCT culture) AS variants FROM objects
WHERE culture IS NOT NULL GROUP BY lower(culture) HAVING count(DISTINCT culture) > 1
