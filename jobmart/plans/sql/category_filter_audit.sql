SELECT job_mid_code, industry_code, count(*) AS elements, count(DISTINCT id) AS postings,
       coalesce(job_mid_code LIKE '%2%' AND industry_code LIKE '3%', false) AS kept_by_substring,
       coalesce(regexp_matches(job_mid_code, '(^|,)[\s\v\x{85}\pZ]*2[\s\v\x{85}\pZ]*(,|$)')
                AND regexp_matches(industry_code, '(^|,)[\s\v\x{85}\pZ]*3'), false) AS kept_by_entry
FROM leaves WHERE path IS NOT NULL GROUP BY 1, 2
