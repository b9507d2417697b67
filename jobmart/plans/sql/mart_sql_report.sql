SELECT snapshot_date, job_type_name, count(*) AS mart_rows, count(DISTINCT id) AS postings,
       count(DISTINCT company_name) AS companies, min(expiration_date) AS first_deadline
FROM mart GROUP BY ALL
