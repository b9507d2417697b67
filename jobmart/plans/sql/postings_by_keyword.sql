SELECT *, rank() OVER (PARTITION BY snapshot_date ORDER BY postings DESC)::INT AS rank
FROM (SELECT snapshot_date, keyword, count(DISTINCT id) AS postings FROM mart WHERE keyword <> '' GROUP BY ALL)
