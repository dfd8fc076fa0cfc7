WITH t AS (
  SELECT objectID, trim(metadataDate) AS m FROM objects
), p AS (
  SELECT objectID, CASE
    WHEN regexp_matches(m, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$')
      THEN try_strptime(replace(replace(m, 'T', ' '), 'Z', ''), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
    WHEN regexp_matches(m, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
      THEN try_strptime(m, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
    WHEN regexp_matches(m, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(m, '%m/%d/%Y')
  END AS ts FROM t
)
SELECT objectID, ts AS metadata_ts,
       (DATE '2026-07-01' - ts::DATE)::INTEGER AS days_since,
       ((2026 * 12 + 7) - (year(ts) * 12 + month(ts)))::INTEGER AS months_since,
       date_trunc('day', ts + INTERVAL 12 HOUR)::TIMESTAMP AS rounded_day
FROM p
