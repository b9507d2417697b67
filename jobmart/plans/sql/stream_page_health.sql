SELECT to_timestamp(floor(epoch(fetched_at) / 60) * 60) AS window_start, count(*) AS requests,
       count(*) FILTER (reason = 'bad_status') AS errors, count(*) FILTER (reason = 'bad_json') AS bad_bodies,
       sum(len(elements))::BIGINT AS postings
FROM responses GROUP BY 1
