WITH totals AS (
    SELECT run_id, greatest(coalesce(max(total) FILTER (page = 0), 0), 0) AS announced
    FROM responses GROUP BY run_id
),
requests AS (SELECT *, unnest(generate_series(0, ceil(announced / 110)::BIGINT))::INT AS page FROM totals)
SELECT run_id, page, coalesce(reason, 'lost') AS reason,
       CASE WHEN page > 0 THEN least(greatest(announced - page * 110, 0), 110) END AS due
FROM requests LEFT JOIN responses USING (run_id, page)
WHERE fetched_at IS NULL OR reason IN ('bad_status', 'bad_json') OR (reason = 'no_jobs' AND page = 0)
