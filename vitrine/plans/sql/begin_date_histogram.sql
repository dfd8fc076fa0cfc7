SELECT CASE WHEN objectBeginDate IS NULL THEN NULL WHEN objectBeginDate < 1000 THEN 0
            WHEN objectBeginDate >= 2000 THEN 11
            ELSE floor((objectBeginDate - 1000) / 100)::INTEGER + 1 END::INTEGER AS bucket,
       count(*) AS objects
FROM objects GROUP BY 1
