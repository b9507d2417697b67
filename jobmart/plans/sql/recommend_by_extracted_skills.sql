WITH dictionary AS (SELECT DISTINCT term FROM lake_postings JOIN terms ON text = job_name),
texts AS (
    SELECT id, NULL::BIGINT AS user_id, ' ' || lower(description) || ' ' AS body
    FROM (SELECT DISTINCT ON (id) * FROM posting_details ORDER BY id, fetched_at DESC) SEMI JOIN open_postings USING (id)
    UNION ALL SELECT NULL, user_id, ' ' || lower(resume_text) || ' ' FROM resumes SEMI JOIN user_profiles USING (user_id)
),
owned AS (
    SELECT id, user_id, term
    FROM (SELECT *, string_split(body, term) AS parts FROM texts JOIN dictionary ON contains(body, term))
    WHERE len([i FOR i IN range(1, len(parts))
               IF NOT regexp_matches(right(term || parts[i], 1) || left(parts[i + 1] || term, 1), '[A-Za-z0-9+#]')]) > 0
    UNION SELECT id, NULL, term FROM open_terms
    UNION SELECT NULL, user_id, term FROM seeker_terms
),
described AS (
    SELECT id, user_id, list(mean ORDER BY dimension) AS vector
    FROM (SELECT id, user_id, dimension, avg(value::DOUBLE) AS mean
          FROM owned JOIN term_vectors USING (term), unnest(embedding) WITH ORDINALITY AS cell(value, dimension)
          GROUP BY ALL)
    GROUP BY ALL
    HAVING bool_or(mean <> 0)
),
ranked AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, id)::INT AS rank, id, score
    FROM (SELECT u.user_id, p.id, round(list_cosine_similarity(u.vector, p.vector), 6) AS score
          FROM described u, described p WHERE u.user_id IS NOT NULL AND p.id IS NOT NULL)
    QUALIFY rank <= 10
)
SELECT user_id, rank, id, score, list_sort(list_intersect(has, asks)) AS shared_terms
FROM ranked
JOIN (SELECT user_id, list(term) AS has FROM owned GROUP BY user_id) USING (user_id)
JOIN (SELECT id, list(term) AS asks FROM owned GROUP BY id) USING (id)
