SELECT snapshot_date - back AS window_start, term, count(DISTINCT id) AS postings
FROM lake JOIN terms ON text = job_name, unnest([0, 1, 2]) AS windows(back) GROUP BY ALL
