SELECT grouping(job_name, province, education, experience)::INT AS unset_mask,
       job_name, province, education, experience, count(DISTINCT id) AS postings
FROM (SELECT id, j.entry AS job_name, province, required_education_level_name AS education,
             experience_level_name AS experience
      FROM newest_listed
      JOIN entries j ON j.text = newest_listed.job_name
      JOIN locations l ON l.text = location_name)
GROUP BY CUBE (job_name, province, education, experience)
HAVING postings > 0
