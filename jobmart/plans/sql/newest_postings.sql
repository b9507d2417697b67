SELECT snapshot_date,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY posting_date DESC NULLS LAST, id)::INT AS rank,
       id, title, company_name, url, posting_date
FROM listed_postings QUALIFY rank <= 10
