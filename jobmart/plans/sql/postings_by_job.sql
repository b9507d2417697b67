SELECT *, rank() OVER (PARTITION BY snapshot_date ORDER BY postings DESC)::INT AS rank
FROM (SELECT snapshot_date, job_name, count(DISTINCT id) AS postings FROM mart GROUP BY ALL)
