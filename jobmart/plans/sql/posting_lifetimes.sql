WITH calendar AS (
    SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS position, lead(snapshot) OVER (ORDER BY snapshot) AS next
    FROM (SELECT DISTINCT snapshot FROM lake)
),
seen AS (
    SELECT *, position - lag(position) OVER (PARTITION BY id ORDER BY position) > 1 AS came_back
    FROM (SELECT id, snapshot, max(expiration_date) AS deadline FROM dated GROUP BY ALL) JOIN calendar USING (snapshot)
)
SELECT *, CASE WHEN gone_date IS NULL THEN 'listed' WHEN deadline IS NULL THEN 'unknown'
               WHEN gone_date < deadline THEN 'closed_early' ELSE 'expired' END AS outcome
FROM (SELECT id, min(snapshot)::DATE AS first_date, max(snapshot)::DATE AS last_date, count(*) AS snapshots,
             count(*) FILTER (came_back) AS gaps, last(next ORDER BY snapshot)::DATE AS gone_date,
             last(deadline ORDER BY snapshot) AS deadline
      FROM seen GROUP BY id)
