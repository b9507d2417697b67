SELECT industry_name, snapshot_date + ahead::INT AS calendar_date,
       count(*) FILTER (snapshot_date + ahead::INT BETWEEN opens.day AND closes.day) AS open_postings,
       count(*) FILTER (snapshot_date + ahead::INT = opens.day) AS opening,
       count(*) FILTER (snapshot_date + ahead::INT = closes.day) AS closing
FROM open_postings
JOIN days opens ON opens.text = opening_date
JOIN days closes ON closes.text = expiration_date, generate_series(0, 60) AS coming(ahead)
WHERE opens.day <= closes.day GROUP BY 1, 2
