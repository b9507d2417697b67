WITH chosen AS (
    SELECT *, [CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:?[0-5]\d)')
                    THEN (try_strptime(replace(text, 'Z', '+0000'), '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC'
                          + INTERVAL 9 HOUR)::DATE END
               FOR text IN [posting_date, opening_date, expiration_date]] AS local_days
    FROM kept
    WHERE path IS NULL AND NOT failed
      AND snapshot IN (SELECT max(snapshot) FROM runs WHERE NOT failed GROUP BY snapshot::DATE)
),
located AS (
    SELECT *, list_filter([regexp_replace(part, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
                           FOR part IN string_split(replace(place, '&gt;', '>'), '>')],
                          lambda part: part <> '') AS levels
    FROM chosen, unnest(regexp_split_to_array(location_name, '[\s\v]*,[\s\v]*')) AS l(place)
)
SELECT url, tag AS keyword, id, local_days[1] AS posting_date, local_days[2] AS opening_date,
       local_days[3] AS expiration_date, read_cnt, apply_cnt, company_name, title, industry_name,
       CASE WHEN place = '' THEN NULL
            WHEN len(levels) = 0 THEN replace(place, '&gt;', '>')
            ELSE array_to_string([coalesce(display_name, levels[1])] || levels[2:], ' ') END AS location_name,
       job_type_name, job_mid_name, job AS job_name, experience_level_name, required_education_level_name,
       salary_name, close_type_name, snapshot_date, snapshot_hour
FROM located LEFT JOIN province_names ON short_name = levels[1],
     unnest(regexp_split_to_array(keyword, '[\s\v]*,[\s\v]*')) AS k(tag),
     unnest(regexp_split_to_array(job_name, '[\s\v]*,[\s\v]*')) AS j(job)
