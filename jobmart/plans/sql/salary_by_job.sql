SELECT term, band, count(*) AS postings, count(pay) AS disclosed,
       quantile_cont(pay, 0.25) AS p25, quantile_cont(pay, 0.5) AS p50, quantile_cont(pay, 0.75) AS p75
FROM (SELECT term,
             CASE WHEN coalesce(experience_level_min, 0) < 1 THEN 'entry'
                  WHEN experience_level_min <= 3 THEN 'junior' ELSE 'senior' END AS band,
             CASE WHEN regexp_full_match(salary_name, '(\d+|\d{1,3}(,\d{3})+)(~(\d+|\d{1,3}(,\d{3})+)만원|만원 이상)')
                  THEN replace(regexp_extract(salary_name, '[\d,]+'), ',', '')::DOUBLE END AS pay
      FROM posting_terms)
GROUP BY term, band
