WITH totals AS (
    SELECT run_id, greatest(coalesce(max(total) FILTER (page = 0), 0), 0) AS total
    FROM responses GROUP BY run_id
),
requests AS (SELECT *, unnest(generate_series(0, ceil(total / 110)::BIGINT))::INT AS page FROM totals)
SELECT run_id, page, requests.total, status, coalesce(len(elements), 0) AS postings
FROM requests LEFT JOIN responses USING (run_id, page)
