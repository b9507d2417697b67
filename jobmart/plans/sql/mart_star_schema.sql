WITH listed_values AS (
    SELECT snapshot_date, id, 'keywords' AS kind, entry AS value FROM daily JOIN entries ON text = keyword
    UNION SELECT snapshot_date, id, 'jobs', entry FROM daily JOIN entries ON text = job_name
    UNION SELECT snapshot_date, id, 'locations', clean FROM daily JOIN locations ON text = location_name
)
SELECT snapshot_date, id, max(title) AS title, max(company_name) AS company_name,
       max(expiration_date) AS expiration_date, max(read_cnt) AS read_cnt, max(apply_cnt) AS apply_cnt,
       list_sort(coalesce(list(DISTINCT value) FILTER (kind = 'keywords' AND value <> ''), [])) AS keywords,
       list_sort(coalesce(list(DISTINCT value) FILTER (kind = 'jobs' AND value <> ''), [])) AS jobs,
       list_sort(coalesce(list(DISTINCT value) FILTER (kind = 'locations' AND value <> ''), [])) AS locations
FROM daily LEFT JOIN listed_values USING (snapshot_date, id)
GROUP BY snapshot_date, id
