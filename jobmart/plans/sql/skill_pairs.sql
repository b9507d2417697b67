WITH counted AS (SELECT id, term, count(*) OVER (PARTITION BY term) AS listed FROM posting_terms)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS together,
       together * (SELECT count(DISTINCT id) FROM counted) / (a.listed * b.listed) AS lift,
       together / (a.listed + b.listed - together) AS jaccard
FROM counted a JOIN counted b ON a.id = b.id AND a.term < b.term
GROUP BY a.term, b.term, a.listed, b.listed HAVING together >= 5
