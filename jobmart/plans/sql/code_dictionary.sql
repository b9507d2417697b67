WITH lists AS (
    SELECT id, kind, string_split(codes, ',') AS codes, string_split(names, ',') AS names
    FROM lake, (VALUES ('industry', industry_code, industry_name), ('location', location_code, location_name),
                       ('job_type', job_type_code, job_type_name), ('job_mid', job_mid_code, job_mid_name),
                       ('job', job_code, job_name)) AS paired(kind, codes, names)
),
pairs AS (
    SELECT DISTINCT id, kind,
           regexp_replace(unnest(codes), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS code,
           regexp_replace(unnest(names), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS name
    FROM lists WHERE len(codes) = len(names)
)
SELECT kind, code, first(name ORDER BY uses DESC, name) AS name,
       count(DISTINCT name) AS spellings, count(DISTINCT id) AS postings
FROM (SELECT *, count(*) OVER (PARTITION BY kind, code, name) AS uses FROM pairs WHERE code <> '' AND name <> '')
GROUP BY kind, code
