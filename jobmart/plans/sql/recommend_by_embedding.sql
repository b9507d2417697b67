SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, id)::INT AS rank, id, score
FROM embedding_scores QUALIFY rank <= 10
