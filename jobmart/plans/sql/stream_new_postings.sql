WITH fetched AS (
    SELECT *, min(fetched_at) OVER (PARTITION BY id) AS first_fetched_at
    FROM kept ANTI JOIN lake USING (id) WHERE path IS NULL AND id IS NOT NULL
)
SELECT id, first_fetched_at, max(title) FILTER (fetched_at = first_fetched_at) AS title,
       max(company_name) FILTER (fetched_at = first_fetched_at) AS company_name,
       count(DISTINCT (run_id, page)) AS pages
FROM fetched GROUP BY id, first_fetched_at
