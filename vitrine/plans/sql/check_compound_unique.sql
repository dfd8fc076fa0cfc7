SELECT objectID, metadataDate, count(*) AS n_records FROM objects
WHERE NOT (objectID IS NULL AND metadataDate IS NULL)
GROUP BY objectID, metadataDate HAVING count(*) > 1
