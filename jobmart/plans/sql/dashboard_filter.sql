SELECT snapshot_date, id, max(title) AS title, max(company_name) AS company_name,
       max(read_cnt) AS read_cnt, max(apply_cnt) AS apply_cnt
FROM listed
WHERE job_name IN (SELECT text FROM entries WHERE entry IN ('데이터엔지니어', 'Spark'))
  AND location_name IN (SELECT text FROM locations WHERE province IN ('서울', '서울시', '경기', '경기도'))
GROUP BY ALL
