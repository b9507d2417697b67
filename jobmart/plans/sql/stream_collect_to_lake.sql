SELECT run_id, snapshot_date, snapshot_hour, id, title, company_name, location_name, read_cnt
FROM kept WHERE path IS NULL AND NOT failed
