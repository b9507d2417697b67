SELECT *, holders / nullif(postings, 0) AS holders_per_posting
FROM (SELECT term,
             (SELECT count(*) FROM open_terms WHERE open_terms.term = known.term) AS postings,
             (SELECT count(*) FROM seeker_terms WHERE seeker_terms.term = known.term) AS holders,
             (SELECT count(*) FROM seekers WHERE desired_job = known.term) AS seekers
      FROM (SELECT term FROM open_terms UNION SELECT term FROM seeker_terms) known)
