SELECT snapshot_date, job AS job_name, snapshot_hour,
       sum(len(string_split(keyword, ',')) * len(string_split(location_name, ',')))::BIGINT AS mart_rows,
       count(DISTINCT id) AS postings
FROM kept, unnest(regexp_split_to_array(job_name, '[\s\v]*,[\s\v]*')) AS jobs(job)
WHERE path IS NULL AND NOT failed AND keyword IS NOT NULL AND location_name IS NOT NULL
  AND snapshot IN (SELECT max(snapshot) FROM runs WHERE NOT failed GROUP BY snapshot::DATE)
GROUP BY 1, 2, 3
