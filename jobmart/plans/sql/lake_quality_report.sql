WITH conflicts AS (SELECT snapshot, id, count(*) > 1 AS conflicting FROM (SELECT DISTINCT * FROM lake) GROUP BY ALL)
SELECT snapshot_date, snapshot_hour, count(*) AS lake_rows, count(DISTINCT id) AS postings,
       count(DISTINCT id) FILTER (conflicting) AS conflicting_ids,
       count(*) FILTER (keyword IS NULL OR job_name IS NULL OR location_name IS NULL) AS null_list_rows,
       count(*) FILTER (read_cnt IS NULL OR apply_cnt IS NULL) AS null_counter_rows,
       count(*) - count(posting_date) AS bad_posting_dates,
       count(*) - count(opening_date) AS bad_opening_dates,
       count(*) - count(expiration_date) AS bad_expiration_dates,
       count(*) FILTER (expiration_date < snapshot_date) AS expired_rows
FROM dated JOIN conflicts USING (snapshot, id) GROUP BY ALL
