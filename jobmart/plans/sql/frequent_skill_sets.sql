WITH RECURSIVE contained(id, terms, last_term, set_size) AS (
    SELECT id, term, term, 1 FROM posting_terms
    UNION ALL
    SELECT id, terms || ',' || term, term, set_size + 1
    FROM contained JOIN posting_terms USING (id) WHERE term > last_term AND set_size < 5
)
SELECT terms, set_size, count(*) AS postings, count(*) / total AS support
FROM contained, (SELECT count(DISTINCT id) AS total FROM posting_terms)
WHERE set_size > 1 GROUP BY terms, set_size, total HAVING count(*) >= 5 AND count(*) * 200 >= total
