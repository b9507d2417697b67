WITH targets AS (
    SELECT user_id, desired_job, id, count(*) OVER (PARTITION BY user_id) AS total
    FROM seekers JOIN open_terms ON term = desired_job
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, term)::INT AS rank,
       term, count(*) AS postings, count(*) / total AS share
FROM targets JOIN open_terms USING (id) ANTI JOIN seeker_terms USING (user_id, term)
WHERE term <> desired_job GROUP BY user_id, term, total QUALIFY rank <= 5
