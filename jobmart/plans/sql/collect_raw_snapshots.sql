SELECT run_id, snapshot::DATE AS snapshot_date, hour(snapshot)::INT AS snapshot_hour,
       IF(failed, 'failed', 'stored') AS outcome,
       IF(failed, NULL, coalesce(max(total) FILTER (page = 0), 0)) AS total,
       IF(failed, NULL, count(*) FILTER (reason = 'bad_status')) AS pages_skipped,
       IF(failed, NULL, sum(len(elements)))::BIGINT AS postings
FROM runs JOIN responses USING (run_id)
GROUP BY run_id, snapshot, failed
