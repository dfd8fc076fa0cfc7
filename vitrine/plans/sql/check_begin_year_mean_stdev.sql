WITH s AS (
  SELECT classification, avg(objectBeginDate) AS m, stddev_samp(objectBeginDate) AS sd
  FROM objects WHERE objectBeginDate IS NOT NULL GROUP BY classification)
SELECT classification, 'mean' AS statistic, m::DOUBLE AS value FROM s WHERE m < 1400 OR m > 1900
UNION ALL SELECT classification, 'stdev', sd::DOUBLE FROM s WHERE sd > 300
