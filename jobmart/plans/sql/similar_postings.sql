WITH sized AS (
    SELECT id, company_name, term, count(*) OVER (PARTITION BY id) AS size
    FROM open_postings JOIN terms ON text = job_name
),
pairs AS (
    SELECT a.id, b.id AS similar_id, count(*) / (a.size + b.size - count(*)) AS score
    FROM sized a JOIN sized b USING (term)
    WHERE a.id <> b.id AND coalesce(a.company_name <> b.company_name, true)
    GROUP BY a.id, b.id, a.size, b.size
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY score DESC, similar_id)::INT AS rank, similar_id, score
FROM pairs QUALIFY rank <= 5
