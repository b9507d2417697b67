SELECT snapshot_date, count(*) AS postings, count(*) - count(hours) AS undated,
       count(*) FILTER (hours > 24) AS over_a_day,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM (SELECT snapshot_date, date_diff('hour', date_trunc('hour', local_time), snapshot) AS hours
      FROM sightings LEFT JOIN days ON text = posting_date
      QUALIFY snapshot = min(snapshot) OVER (PARTITION BY id))
GROUP BY snapshot_date
