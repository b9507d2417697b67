SELECT snapshot_date, snapshot_hour, count(*) AS lake_rows, sum(fanout)::BIGINT AS mart_rows,
       count(DISTINCT id) FILTER (fanout > 0) AS mart_postings,
       count(DISTINCT id) - mart_postings AS lost_postings,
       max(fanout) AS max_fanout, first(id ORDER BY fanout DESC, id) AS max_fanout_id
FROM (SELECT *, coalesce(len(string_split(keyword, ',')) * len(string_split(job_name, ','))
                         * len(string_split(location_name, ',')), 0) AS fanout FROM lake)
GROUP BY snapshot_date, snapshot_hour
