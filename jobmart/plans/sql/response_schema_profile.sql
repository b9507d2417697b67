WITH RECURSIVE members(element, local_time, field_path, value) AS (
    SELECT row_number() OVER (), local_time, NULL::VARCHAR, value
    FROM responses, unnest(elements) AS listed(value)
    UNION ALL
    SELECT element, local_time, concat(field_path || '.', member.key), member.value
    FROM members, json_each(members.value) AS member
    WHERE json_type(members.value) = 'OBJECT'
)
SELECT local_time::DATE AS snapshot_date, hour(local_time)::INT AS snapshot_hour, field_path,
       CASE coalesce(json_type(value), 'NULL')
            WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT element) AS postings
FROM members WHERE field_path IS NOT NULL GROUP BY 1, 2, 3, 4
