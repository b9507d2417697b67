SELECT snapshot_date, id, k.entry AS keyword, j.entry AS job_name, l.clean AS location_name,
       daily.keyword IS NULL OR daily.job_name IS NULL OR daily.location_name IS NULL AS incomplete
FROM daily
LEFT JOIN entries k ON k.text = daily.keyword
LEFT JOIN entries j ON j.text = daily.job_name
LEFT JOIN locations l ON l.text = daily.location_name
