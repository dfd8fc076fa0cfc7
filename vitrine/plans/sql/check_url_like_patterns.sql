SELECT 'object_url' AS check_name, objectID, objectURL AS value FROM objects
WHERE objectURL IS NULL OR NOT (objectURL LIKE 'https://collection.example/%')
UNION ALL
SELECT 'primary_image', objectID, primaryImage FROM objects
WHERE primaryImage IS NULL OR NOT (primaryImage LIKE '' OR primaryImage LIKE 'https://img.collection.example/%')
