SELECT path, snapshot_date, snapshot_hour, id, title, company_name, location_name, read_cnt
FROM flattened WHERE path IS NOT NULL
