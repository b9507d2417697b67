WITH copies AS (SELECT run_id, id, count(*) AS copies FROM leaves WHERE path IS NULL GROUP BY ALL)
SELECT run_id, total, coalesce(sum(copies), 0)::BIGINT AS received, count(id) AS distinct_ids,
       count(id) FILTER (copies > 1) AS repeated_ids,
       IF(total IS NULL, NULL, greatest(total - count(id), 0)) AS missing
FROM (SELECT run_id, max(total) FILTER (page = 0) AS total FROM responses GROUP BY run_id)
LEFT JOIN copies USING (run_id)
GROUP BY run_id, total
