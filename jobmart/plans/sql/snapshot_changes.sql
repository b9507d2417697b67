WITH steps AS (
    SELECT snapshot AS later, lag(snapshot) OVER (ORDER BY snapshot) AS earlier
    FROM (SELECT DISTINCT snapshot FROM lake) QUALIFY earlier IS NOT NULL
),
compared AS (
    SELECT later, id, old.snapshot IS NOT NULL AS was_there, new.snapshot IS NOT NULL AS is_there,
           concat_ws(',', IF(old.title IS DISTINCT FROM new.title, 'title', NULL),
                     IF(old.job_name IS DISTINCT FROM new.job_name, 'job_name', NULL),
                     IF(old.location_name IS DISTINCT FROM new.location_name, 'location_name', NULL),
                     IF(old.salary_name IS DISTINCT FROM new.salary_name, 'salary_name', NULL),
                     IF(old.expiration_date IS DISTINCT FROM new.expiration_date, 'expiration_date', NULL)) AS edits
    FROM (FROM sightings JOIN steps ON snapshot = earlier) old
    FULL JOIN (FROM sightings JOIN steps ON snapshot = later) new USING (later, id)
)
SELECT later::DATE AS snapshot_date, hour(later)::INT AS snapshot_hour, id,
       CASE WHEN NOT is_there THEN 'removed' WHEN later = first_seen THEN 'added'
            WHEN NOT was_there THEN 'returned' WHEN edits <> '' THEN 'edited' END AS change,
       IF(change = 'edited', edits, NULL) AS changed_columns
FROM compared JOIN (SELECT id, min(snapshot) AS first_seen FROM lake GROUP BY id) USING (id)
WHERE change IS NOT NULL
