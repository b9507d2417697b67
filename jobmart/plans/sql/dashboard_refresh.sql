WITH jobs AS (
    SELECT entry AS job, newest_listed.* FROM newest_listed JOIN entries ON text = job_name WHERE entry <> ''
),
charts AS (
    SELECT job, id, 'education' AS panel, required_education_level_name AS label FROM jobs
    UNION ALL SELECT job, id, 'experience', experience_level_name FROM jobs
    UNION ALL SELECT job, id, 'industry', industry_name FROM jobs
    UNION ALL SELECT job, id, 'keyword', nullif(entry, '') FROM jobs JOIN entries ON text = keyword
    UNION ALL SELECT job, id, 'region', shown_province FROM jobs JOIN locations ON text = location_name
),
lists AS (
    SELECT job, 'most_viewed' AS panel, id, max(read_cnt) AS amount FROM jobs GROUP BY ALL
    UNION ALL SELECT job, 'most_applied', id, max(apply_cnt) FROM jobs GROUP BY ALL
    UNION ALL SELECT job, 'newest', id, min(snapshot_date - posting_date) FROM jobs GROUP BY ALL
    UNION ALL SELECT job, 'closing_soon', id, max(expiration_date - snapshot_date) AS days_left
              FROM jobs GROUP BY ALL HAVING days_left BETWEEN 0 AND 7
)
SELECT job, panel, label, count(DISTINCT id) AS amount FROM charts WHERE label IS NOT NULL GROUP BY ALL
UNION ALL
SELECT * FROM lists WHERE amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job, panel ORDER BY IF(panel LIKE 'most%', -amount, amount), id) <= 10
