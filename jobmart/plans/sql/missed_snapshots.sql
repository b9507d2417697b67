WITH slots AS (
    SELECT day + to_hours(hour) AS slot, (SELECT count(DISTINCT id) FROM lake WHERE snapshot = slot) AS postings
    FROM (SELECT unnest(generate_series(DATE '2025-03-11', max(snapshot_date), INTERVAL 1 DAY)) AS day FROM lake),
         unnest([10, 12, 14, 16, 18, 20]) AS hours(hour)
)
SELECT slot::DATE AS snapshot_date, hour(slot)::INT AS snapshot_hour,
       CASE WHEN postings > 0 THEN 'present'
            WHEN EXISTS (FROM lake_files WHERE suffix(path, strftime(slot, '_%Y_%m_%d_%Hh.parquet'))) THEN 'empty'
            ELSE 'missing' END AS state,
       postings,
       IF(postings > 0, postings - lag(postings) OVER (PARTITION BY postings > 0 ORDER BY slot), NULL) AS change
FROM slots
