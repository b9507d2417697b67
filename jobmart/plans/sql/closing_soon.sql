SELECT snapshot_date,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY expiration_date, id)::INT AS rank,
       id, title, company_name, url, expiration_date, (expiration_date - snapshot_date)::INT AS days_left
FROM listed_postings WHERE days_left BETWEEN 0 AND 7 QUALIFY rank <= 10
