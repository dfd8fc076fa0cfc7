WITH u AS (SELECT DISTINCT objectURL AS object_url FROM objects WHERE objectURL IS NOT NULL),
p AS (SELECT object_url,
             replace(replace(replace(object_url, 'android-app://', ''), 'http://', ''), 'https://', '') AS h,
             replace(replace(object_url, 'http://', ''), 'https://', '') AS s FROM u)
SELECT object_url,
       split_part(split_part(h, '/', 1), '?', 1) AS url_host,
       split_part(CASE WHEN strpos(s, '/') > 0 THEN substr(s, strpos(s, '/') + 1)
                       WHEN strpos(s, '?') > 0 THEN substr(s, strpos(s, '?') + 1)
                       ELSE s END, '?', 1) AS url_path,
       CASE WHEN strpos(object_url, 'id=') > 0
            THEN nullif(split_part(substr(object_url, strpos(object_url, 'id=') + 3), '&', 1), '') END AS url_id
FROM p
