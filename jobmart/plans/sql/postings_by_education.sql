SELECT snapshot_date, required_education_level_name, count(DISTINCT id) AS postings, postings / total AS share
FROM mart JOIN (SELECT snapshot_date, count(DISTINCT id) AS total FROM mart GROUP BY ALL) USING (snapshot_date)
GROUP BY snapshot_date, required_education_level_name, total
