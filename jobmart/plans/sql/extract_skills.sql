WITH posted AS (SELECT DISTINCT id, term FROM lake_postings JOIN terms ON text = job_name),
texts AS (
    SELECT 'posting' AS source, id AS doc_id, NULL AS user_id, ' ' || lower(description) || ' ' AS body
    FROM (SELECT DISTINCT ON (id) * FROM posting_details ORDER BY id, fetched_at DESC)
    UNION ALL SELECT 'resume', resume_id::VARCHAR, user_id, ' ' || lower(resume_text) || ' ' FROM resumes
),
pieces AS (
    SELECT source, doc_id, user_id, term, string_split(body, term) AS parts
    FROM texts JOIN (SELECT DISTINCT term FROM posted) ON contains(body, term)
)
SELECT source, doc_id, term,
       len([i FOR i IN range(1, len(parts))
            IF NOT regexp_matches(right(term || parts[i], 1) || left(parts[i + 1] || term, 1), '[A-Za-z0-9+#]')]) AS mentions,
       CASE WHEN source = 'posting' THEN EXISTS (FROM posted p WHERE p.id = doc_id AND p.term = pieces.term)
            ELSE EXISTS (FROM seeker_terms s WHERE s.user_id = pieces.user_id AND s.term = pieces.term) END AS listed
FROM pieces WHERE mentions > 0
