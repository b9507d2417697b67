SELECT snapshot_date,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY read_cnt DESC NULLS LAST, id)::INT AS rank,
       id, title, company_name, url, read_cnt
FROM listed_postings QUALIFY rank <= 10
