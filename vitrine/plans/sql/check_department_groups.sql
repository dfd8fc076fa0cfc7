SELECT department, 'gallery_at_least_one' AS check_name FROM objects GROUP BY department HAVING count(GalleryNumber) = 0
UNION ALL
SELECT department, 'repository_not_constant' FROM objects GROUP BY department HAVING count(DISTINCT repository) = 1
