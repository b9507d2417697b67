SELECT snapshot_date, job_name, keyword AS benefit, count(DISTINCT id) AS postings, postings / total AS share
FROM mart
JOIN (SELECT snapshot_date, job_name, count(DISTINCT id) AS total FROM mart GROUP BY ALL) USING (snapshot_date, job_name)
WHERE job_name <> '' AND keyword <> ''
GROUP BY snapshot_date, job_name, keyword, total
