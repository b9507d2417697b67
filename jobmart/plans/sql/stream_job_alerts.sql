WITH due AS (
    SELECT term, id, 'new' AS kind, snapshot_date FROM dated JOIN terms ON text = job_name
    WHERE snapshot_date - posting_date BETWEEN 0 AND 1
    UNION
    SELECT term, id, 'closing', snapshot_date FROM dated JOIN terms ON text = job_name
    WHERE expiration_date - snapshot_date BETWEEN 0 AND 3
)
SELECT user_id, snapshot_date, count(*) FILTER (kind = 'new') AS new_postings,
       count(*) FILTER (kind = 'closing') AS closing_postings
FROM (SELECT user_id, id, kind, min(snapshot_date) AS snapshot_date FROM due JOIN seekers ON term = desired_job GROUP BY ALL)
GROUP BY ALL
