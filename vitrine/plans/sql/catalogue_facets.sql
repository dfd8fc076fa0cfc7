WITH pairs AS (
    SELECT 'classification' AS facet, classification AS value, "objectID" FROM objects
    UNION ALL SELECT 'culture', culture, "objectID" FROM objects
    UNION ALL SELECT 'period', period, "objectID" FROM objects
    UNION ALL SELECT 'dynasty', dynasty, "objectID" FROM objects
    UNION ALL SELECT 'country', country, "objectID" FROM objects
), counts AS (
    SELECT facet, value, count(DISTINCT "objectID") AS objects FROM pairs WHERE value <> '' GROUP BY facet, value
), filled AS (
    SELECT * FROM counts
    UNION ALL SELECT DISTINCT facet, '(none)', 0 FROM pairs WHERE facet NOT IN (SELECT facet FROM counts)
)
SELECT facet, value, objects, row_number() OVER (PARTITION BY facet ORDER BY objects DESC, value) AS rank FROM filled
