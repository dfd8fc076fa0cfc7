SELECT objectID, accessionNumber FROM objects
WHERE accessionNumber IS NULL OR NOT regexp_matches(accessionNumber, '^[0-9]{4}\.[0-9]+\.[0-9]+([a-z-]*)$')
