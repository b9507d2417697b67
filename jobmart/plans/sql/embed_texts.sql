SELECT source, text, count(embedding)::INT AS known_terms, (count(term) - count(embedding))::INT AS unknown_terms,
       vector AS embedding
FROM (SELECT 'skills' AS source, skills AS text FROM user_profiles UNION SELECT 'job_name', job_name FROM lake)
LEFT JOIN terms USING (text) LEFT JOIN term_vectors USING (term) LEFT JOIN vectors USING (text)
WHERE text IS NOT NULL GROUP BY source, text, vector
