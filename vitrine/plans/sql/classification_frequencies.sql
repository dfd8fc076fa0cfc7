SELECT classification AS value, count(*) AS n FROM objects GROUP BY classification
