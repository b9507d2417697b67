SELECT snapshot_date, job_name,
       row_number() OVER (PARTITION BY snapshot_date, job_name ORDER BY read_cnt DESC NULLS LAST, id)::INT AS rank,
       id, title, company_name, read_cnt
FROM (SELECT snapshot_date, entry AS job_name, id, max(title) AS title, max(company_name) AS company_name,
             max(read_cnt) AS read_cnt
      FROM listed JOIN entries ON text = listed.job_name WHERE entry <> '' GROUP BY 1, 2, 3)
QUALIFY rank <= 10
