SELECT term, experience_level_code, count(*) AS postings, sum(read_cnt)::BIGINT AS views,
       sum(apply_cnt)::BIGINT AS applications, applications / nullif(views, 0) AS apply_rate,
       median(apply_cnt::DOUBLE) AS median_applications
FROM posting_terms WHERE read_cnt IS NOT NULL AND apply_cnt IS NOT NULL
GROUP BY term, experience_level_code
