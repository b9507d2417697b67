WITH earlier AS (
    SELECT id, job_name FROM sightings
    WHERE snapshot = (SELECT max(snapshot) FROM lake WHERE snapshot < (SELECT max(snapshot) FROM lake))
),
old_lists AS (
    SELECT user_id, id, row_number() OVER (
        PARTITION BY user_id ORDER BY round(list_cosine_similarity(u.vector, p.vector), 6) DESC, id)::INT AS previous_rank
    FROM user_profiles JOIN vectors u ON u.text = skills, earlier JOIN vectors p ON p.text = job_name
    WHERE list_dot_product(u.vector, u.vector) > 0 AND list_dot_product(p.vector, p.vector) > 0
    QUALIFY previous_rank <= 10
),
new_lists AS (
    SELECT user_id, id, score, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, id)::INT AS rank
    FROM embedding_scores QUALIFY rank <= 10
)
SELECT user_id, id,
       CASE WHEN rank IS NOT NULL AND previous_rank IS NOT NULL THEN 'kept' WHEN rank IS NOT NULL THEN 'entered'
            WHEN snapshot IS NOT NULL THEN 'dropped' ELSE 'gone' END AS change,
       previous_rank, rank, score,
       CASE WHEN rank IS NOT NULL THEN job_name IN (SELECT job_name FROM earlier WHERE job_name IS NOT NULL) END AS reused
FROM old_lists FULL JOIN new_lists USING (user_id, id) LEFT JOIN open_postings USING (id)
