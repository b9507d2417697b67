SELECT snapshot_date, 'location' AS level, string_split(location_name, ' ')[1] AS province,
       location_name, count(DISTINCT id) AS postings
FROM mart GROUP BY ALL
UNION ALL
SELECT snapshot_date, 'province', string_split(location_name, ' ')[1], NULL, count(DISTINCT id) FROM mart GROUP BY ALL
UNION ALL
SELECT snapshot_date, 'total', NULL, NULL, count(DISTINCT id) FROM mart GROUP BY ALL
