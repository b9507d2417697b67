WITH seen AS (
    SELECT user_id, p.*, posted.day AS posted, closed.day AS deadline
    FROM eligible e
    JOIN open_postings p USING (id)
    LEFT JOIN days posted ON posted.text = posting_date
    LEFT JOIN days closed ON closed.text = expiration_date
    WHERE desired_job IS NULL OR EXISTS (FROM open_terms t WHERE t.id = e.id AND term = desired_job)
),
bars AS (
    SELECT user_id, id, 'education' AS panel, required_education_level_name AS label, NULL::DATE AS week FROM seen
    UNION SELECT user_id, id, 'experience', experience_level_name, NULL FROM seen
    UNION SELECT user_id, id, 'industry', industry_name, date_trunc('week', posted)::DATE FROM seen
    UNION SELECT user_id, id, 'job', term, NULL FROM seen JOIN terms ON text = job_name
    UNION SELECT user_id, id, 'region', shown_province, NULL FROM seen JOIN locations ON text = location_name
    UNION SELECT user_id, id, 'keyword',
                 nullif(lower(regexp_replace(entry, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')), ''), NULL
          FROM seen JOIN entries ON text = keyword
),
figures AS (
    SELECT user_id, id, 'most_viewed' AS panel, read_cnt AS amount, -1 AS direction FROM seen
    UNION ALL SELECT user_id, id, 'most_applied', apply_cnt, -1 FROM seen
    UNION ALL SELECT user_id, id, 'newest', snapshot_date - posted, 1 FROM seen
    UNION ALL SELECT user_id, id, 'closing_soon', deadline - snapshot_date, 1 FROM seen
              WHERE deadline - snapshot_date BETWEEN 0 AND 7
)
SELECT user_id, panel, label, week, count(*) AS amount FROM bars WHERE label IS NOT NULL GROUP BY ALL
UNION ALL
SELECT user_id, panel, id, NULL, amount FROM figures WHERE amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, panel ORDER BY direction * amount::HUGEINT, id) <= 10
