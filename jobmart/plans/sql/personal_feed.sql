SELECT user_id, 'newest' AS feed, row_number() OVER (PARTITION BY user_id ORDER BY posted DESC, id)::INT AS rank,
       id, posted AS feed_date
FROM matches WHERE posted IS NOT NULL QUALIFY rank <= 5
UNION ALL
SELECT user_id, 'closing_soon', row_number() OVER (PARTITION BY user_id ORDER BY deadline, id)::INT AS rank, id, deadline
FROM matches WHERE deadline - snapshot_date BETWEEN 0 AND 7 QUALIFY rank <= 5
