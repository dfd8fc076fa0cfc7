SELECT objectID, primaryImage, primaryImageSmall, objectURL FROM objects
WHERE NOT (primaryImage IS NULL AND primaryImageSmall IS NULL AND objectURL IS NULL)
  AND (primaryImage IS NULL OR primaryImageSmall IS NULL OR objectURL IS NULL
       OR primaryImage = primaryImageSmall OR primaryImage = objectURL OR primaryImageSmall = objectURL)
