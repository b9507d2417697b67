WITH seen AS (
    SELECT id, snapshot, title, expiration_date, read_cnt FROM lake
    UNION ALL
    SELECT id, snapshot, title, expiration_date, read_cnt FROM kept
    WHERE path IS NOT NULL AND NOT failed AND id IS NOT NULL
)
SELECT id, first_seen::DATE AS first_date, snapshot::DATE AS last_date, hour(snapshot)::INT AS last_hour,
       max(title) AS title, max(expiration_date) AS expiration_date, max(read_cnt) AS read_cnt,
       snapshot = (SELECT max(snapshot) FROM seen) AS active
FROM seen JOIN (SELECT id, min(snapshot) AS first_seen, max(snapshot) AS snapshot FROM seen GROUP BY id)
USING (id, snapshot)
GROUP BY id, first_seen, snapshot
