WITH marked AS (
    SELECT *, [title, job_name, location_name, salary_name, expiration_date] AS tracked,
           tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY snapshot) AS starts
    FROM sightings
),
versions AS (
    SELECT id, version, title, job_name, location_name, salary_name, expiration_date,
           min(snapshot) AS since, count(*) AS snapshots
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY snapshot)::INT AS version FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (since, snapshots), since::DATE AS from_date, hour(since)::INT AS from_hour,
       (lead(since) OVER in_time)::DATE AS to_date, hour(lead(since) OVER in_time)::INT AS to_hour, snapshots
FROM versions WINDOW in_time AS (PARTITION BY id ORDER BY version)
