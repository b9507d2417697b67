SELECT id, count(*) AS readings, first(read_cnt ORDER BY snapshot) AS first_views,
       last(read_cnt ORDER BY snapshot) AS last_views,
       coalesce(sum(step) FILTER (step > 0), 0)::BIGINT AS gained, count(*) FILTER (step < 0) AS falls
FROM (SELECT *, read_cnt - lag(read_cnt) OVER (PARTITION BY id ORDER BY snapshot) AS step
      FROM sightings WHERE read_cnt IS NOT NULL)
GROUP BY id
