SELECT day AS snapshot_date,
       CASE WHEN path IS NULL THEN 'failed' WHEN mart_rows IS NULL THEN 'empty' ELSE 'built' END AS outcome,
       path AS source_path,
       IF(path IS NULL, NULL, coalesce(lake_rows, 0)) AS lake_rows,
       IF(path IS NULL, NULL, coalesce(mart_rows, 0)) AS mart_rows,
       IF(path IS NULL, NULL, coalesce(ids, 0)) AS postings
FROM (SELECT unnest(generate_series(DATE '2025-03-11', max(day), INTERVAL 1 DAY))::DATE AS day FROM filed)
LEFT JOIN written_last USING (day)
LEFT JOIN (SELECT file_path AS path, count(*) AS lake_rows FROM lake GROUP BY ALL) USING (path)
LEFT JOIN (SELECT file_path AS path, count(*) AS mart_rows, count(DISTINCT id) AS ids
           FROM exploded GROUP BY ALL) USING (path)
