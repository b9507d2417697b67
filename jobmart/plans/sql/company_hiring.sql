WITH named AS (
    SELECT *, nullif(regexp_replace(company_name, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '') AS company
    FROM postings
),
top_jobs AS (
    SELECT company AS employer, first(term ORDER BY listed DESC, term) AS top_job
    FROM (SELECT company, term, count(*) AS listed FROM named JOIN terms ON text = job_name GROUP BY ALL)
    GROUP BY company
)
SELECT company, count(*) AS postings, count(*) FILTER (snapshot = (SELECT max(snapshot) FROM lake)) AS active,
       coalesce(sum(read_cnt), 0)::BIGINT AS views, coalesce(sum(apply_cnt), 0)::BIGINT AS applications,
       count(*) / (SELECT count(*) FROM named) AS share, top_job
FROM named LEFT JOIN top_jobs ON company IS NOT DISTINCT FROM employer
GROUP BY company, top_job
