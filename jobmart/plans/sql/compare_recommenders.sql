WITH lists AS (
    SELECT ranker, user_id, list(id ORDER BY score DESC, id)[:10] AS ids
    FROM (SELECT 'embedding' AS ranker, * FROM embedding_scores
          UNION ALL SELECT 'keyword', * FROM keyword_scores
          UNION ALL SELECT 'tfidf', * FROM tfidf_scores)
    GROUP BY ALL
)
SELECT u.user_id, ranker_a, ranker_b, coalesce(len(a.ids), 0)::INT AS size_a, coalesce(len(b.ids), 0)::INT AS size_b,
       coalesce(len(list_intersect(a.ids, b.ids)), 0)::INT AS shared
FROM user_profiles u
CROSS JOIN (VALUES ('embedding', 'keyword'), ('embedding', 'tfidf'), ('keyword', 'tfidf')) AS pairs(ranker_a, ranker_b)
LEFT JOIN lists a ON a.user_id = u.user_id AND a.ranker = ranker_a
LEFT JOIN lists b ON b.user_id = u.user_id AND b.ranker = ranker_b
