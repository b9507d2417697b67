WITH RECURSIVE versions AS (SELECT DISTINCT id, company_name, title, job_name, location_name FROM lake),
links AS (
    SELECT a.id AS a, b.id AS b FROM versions a JOIN versions b USING (company_name, title)
    WHERE company_name <> '' AND title <> ''
    UNION
    SELECT a.id, b.id FROM versions a JOIN versions b USING (company_name, job_name, location_name)
    WHERE company_name <> '' AND job_name <> '' AND location_name <> ''
),
reached(id, other) AS (SELECT id, id FROM versions UNION SELECT id, b FROM reached JOIN links ON other = a)
SELECT id, min(other) AS group_id, count(*) AS group_size, min(first_date) AS first_date
FROM reached JOIN (SELECT id AS other, min(snapshot_date) AS first_date FROM lake GROUP BY id) USING (other)
GROUP BY id
