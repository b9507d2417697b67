WITH descriptions AS (SELECT DISTINCT ON (id) id, description FROM posting_details ORDER BY id, fetched_at DESC),
posting_counts AS (
    SELECT id, lower(word) AS token, count(*) AS uses
    FROM open_postings LEFT JOIN descriptions USING (id),
         unnest(regexp_extract_all(concat_ws(' ', title, job_name, keyword, description), '[\pL\p{Nd}+#]+')) AS words(word)
    GROUP BY ALL
),
resume_counts AS (
    SELECT resume_id, user_id, lower(word) AS token, count(*) AS uses
    FROM resumes, unnest(regexp_extract_all(resume_text, '[\pL\p{Nd}+#]+')) AS words(word) GROUP BY ALL
),
rarity AS (
    SELECT token, ln(((SELECT count(*) FROM open_postings) + 1) / (count(*) + 1)) AS idf FROM posting_counts GROUP BY token
),
scores AS (
    SELECT resume_id, user_id, id, round(sum(r.weight * p.weight) / nullif(max(r.norm * p.norm), 0), 6) AS score
    FROM (SELECT *, uses * idf AS weight, sqrt(sum(weight * weight) OVER (PARTITION BY resume_id)) AS norm
          FROM resume_counts JOIN rarity USING (token)) r
    JOIN (SELECT *, uses * idf AS weight, sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS norm
          FROM posting_counts JOIN rarity USING (token)) p USING (token)
    GROUP BY resume_id, user_id, id
)
SELECT resume_id, row_number() OVER (PARTITION BY resume_id ORDER BY score DESC, id)::INT AS rank, user_id, id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
