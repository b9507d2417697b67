SELECT snapshot_date, industry_name, grain, date_trunc(grain, posting_date)::DATE AS period_start,
       count(DISTINCT id) AS postings
FROM listed, unnest(['day', 'week', 'month']) AS grains(grain)
WHERE posting_date IS NOT NULL GROUP BY ALL
