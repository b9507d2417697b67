SELECT user_id, (SELECT count(*) FROM open_terms WHERE term = desired_job) AS wanted, count(id) AS eligible,
       count(*) FILTER (posted = snapshot_date) AS new_today,
       count(*) FILTER (deadline - snapshot_date BETWEEN 0 AND 7) AS closing_soon
FROM seekers LEFT JOIN matches USING (user_id) GROUP BY user_id, desired_job
