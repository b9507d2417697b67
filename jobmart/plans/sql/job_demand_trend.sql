WITH listed_terms AS (SELECT DISTINCT snapshot_date, term, id FROM lake JOIN terms ON text = job_name),
grid AS (
    SELECT snapshot_date, term, count(id) AS postings, count(id) / total AS share
    FROM (SELECT snapshot_date, count(DISTINCT id) AS total FROM lake GROUP BY ALL)
    CROSS JOIN (SELECT DISTINCT term FROM listed_terms)
    LEFT JOIN listed_terms USING (snapshot_date, term)
    GROUP BY snapshot_date, term, total
)
SELECT today.*,
       today.postings - max(past.postings) FILTER (past.snapshot_date = today.snapshot_date - 7) AS week_change,
       avg(past.postings) FILTER (past.snapshot_date > today.snapshot_date - 7) AS week_mean
FROM grid today JOIN grid past ON past.term = today.term AND today.snapshot_date - past.snapshot_date BETWEEN 0 AND 7
GROUP BY today.snapshot_date, today.term, today.postings, today.share
