SELECT objectID, 'isHighlight' AS field_name, CAST(isHighlight AS VARCHAR) AS value FROM objects
UNION ALL SELECT objectID, 'isPublicDomain', CAST(isPublicDomain AS VARCHAR) FROM objects
UNION ALL SELECT objectID, 'isTimelineWork', CAST(isTimelineWork AS VARCHAR) FROM objects
