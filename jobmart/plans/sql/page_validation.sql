SELECT run_id, page,
       CASE WHEN reason = 'bad_json' OR (page = 0 AND reason IS NOT NULL) THEN 'fatal'
            WHEN reason = 'bad_status' THEN 'skipped'
            ELSE 'ok' END AS verdict,
       reason, failed AS run_failed
FROM responses JOIN runs USING (run_id)
