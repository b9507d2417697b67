WITH lists AS (
    SELECT ranker, user_id, id, row_number() OVER (PARTITION BY ranker, user_id ORDER BY score DESC, id) AS rank
    FROM (SELECT 'embedding' AS ranker, * FROM embedding_scores
          UNION ALL SELECT 'keyword', * FROM keyword_scores
          UNION ALL SELECT 'tfidf', * FROM tfidf_scores)
    QUALIFY rank <= 10
),
per_user AS (
    SELECT ranker, user_id, desired_job, count(rank) AS listed, count(term) AS hits,
           min(rank) FILTER (term IS NOT NULL) AS first_hit
    FROM seekers
    CROSS JOIN (VALUES ('embedding'), ('keyword'), ('tfidf')) AS rankers(ranker)
    LEFT JOIN lists USING (ranker, user_id)
    LEFT JOIN open_terms ON open_terms.id = lists.id AND term = desired_job
    WHERE desired_job IS NOT NULL
    GROUP BY ALL
)
SELECT ranker, desired_job AS term, count(*) AS users, count(*) FILTER (listed > 0) AS served,
       avg((hits > 0)::INT) AS hit_rate, sum(hits) / nullif(sum(listed), 0) AS precision,
       avg(coalesce(1 / first_hit, 0)) AS reciprocal_rank
FROM per_user
GROUP BY GROUPING SETS ((ranker, desired_job), (ranker))
