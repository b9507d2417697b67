SELECT exploded.* EXCLUDE (file_path, snapshot, snapshot_date), day AS snapshot_date
FROM exploded JOIN written_last ON path = file_path
