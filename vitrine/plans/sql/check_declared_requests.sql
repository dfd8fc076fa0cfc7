WITH l AS (SELECT run_id, sum(coalesce(ids_requested, 0)) AS declared FROM fetch_runs GROUP BY run_id),
r AS (SELECT run_id, count(DISTINCT response_id) AS logged FROM api_responses GROUP BY run_id),
j AS (SELECT coalesce(l.run_id, r.run_id) AS run_id, coalesce(declared, 0)::BIGINT AS declared,
             coalesce(logged, 0)::BIGINT AS logged FROM l FULL JOIN r ON l.run_id = r.run_id)
SELECT run_id, declared, logged, declared - logged AS difference FROM j WHERE declared <> logged
