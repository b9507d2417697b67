WITH views AS (SELECT snapshot_date, id, max(title) AS title, max(read_cnt) AS views FROM lake GROUP BY ALL)
SELECT today.snapshot_date,
       row_number() OVER (PARTITION BY today.snapshot_date ORDER BY today.views - before.views DESC, today.id)::INT AS rank,
       today.id, today.title, today.views, today.views - before.views AS gain
FROM views today JOIN views before ON before.id = today.id AND before.snapshot_date = today.snapshot_date - 1
WHERE today.views > before.views QUALIFY rank <= 10
