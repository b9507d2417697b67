WITH
-- Lookups from stored text to what it means.
days AS (
    SELECT text,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:?[0-5]\d)')
                THEN try_strptime(replace(text, 'Z', '+0000'), '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC'
                     + INTERVAL 9 HOUR END AS local_time,
           local_time::DATE AS day
    FROM (SELECT DISTINCT unnest([posting_date, opening_date, expiration_date]) AS text FROM lake_postings)
),
entries AS (
    SELECT text, unnest(regexp_split_to_array(text, '[\s\v]*,[\s\v]*')) AS entry
    FROM (SELECT DISTINCT unnest([keyword, job_name, location_name]) AS text FROM lake_postings)
),
terms AS (
    SELECT text, lower(regexp_replace(entry, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS term,
           min(position) AS position
    FROM (SELECT job_name AS text FROM lake_postings UNION SELECT skills FROM user_profiles),
         unnest(string_split(text, ',')) WITH ORDINALITY AS split(entry, position)
    GROUP BY 1, 2
    HAVING term <> ''
),
province_names(short_name, display_name) AS (
    VALUES ('서울', '서울시'), ('부산', '부산'), ('대구', '대구'), ('인천', '인천'), ('광주', '광주'),
           ('대전', '대전'), ('울산', '울산'), ('세종', '세종시'), ('경기', '경기도'), ('강원', '강원도'),
           ('충북', '충청북도'), ('충남', '충청남도'), ('전북', '전라북도'), ('전남', '전라남도'),
           ('경북', '경상북도'), ('경남', '경상남도'), ('제주', '제주특별자치도')
),
places AS (
    SELECT entry, len(levels) AS levels, levels[1] AS province, short_name IS NOT NULL AS known,
           coalesce(display_name, levels[1]) AS shown_province,
           CASE WHEN entry = '' THEN NULL
                WHEN len(levels) = 0 THEN replace(entry, '&gt;', '>')
                ELSE array_to_string([shown_province] || levels[2:], ' ') END AS clean
    FROM (SELECT entry,
                 list_filter([regexp_replace(part, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
                              FOR part IN string_split(replace(entry, '&gt;', '>'), '>')],
                             lambda part: part <> '') AS levels
          FROM (SELECT DISTINCT entry FROM entries))
    LEFT JOIN province_names ON short_name = levels[1]
),
locations AS (SELECT text, places.* FROM entries JOIN places USING (entry)),

-- Views of the lake.
lake AS (SELECT *, snapshot_date + to_hours(snapshot_hour) AS snapshot FROM lake_postings),
dated AS (
    SELECT lake.* REPLACE (posted.day AS posting_date, opened.day AS opening_date,
                           closed.day AS expiration_date)
    FROM lake
    LEFT JOIN days posted ON posted.text = posting_date
    LEFT JOIN days opened ON opened.text = opening_date
    LEFT JOIN days closed ON closed.text = expiration_date
),
daily AS (SELECT * FROM dated QUALIFY snapshot = max(snapshot) OVER (PARTITION BY snapshot_date)),
listed AS (
    SELECT * FROM daily WHERE keyword IS NOT NULL AND job_name IS NOT NULL AND location_name IS NOT NULL
),
newest_listed AS (SELECT * FROM listed WHERE snapshot = (SELECT max(snapshot) FROM lake)),
listed_postings AS (SELECT snapshot_date, id, max(COLUMNS(* EXCLUDE (snapshot_date, id))) FROM listed GROUP BY ALL),
sightings AS (SELECT snapshot, id, max(COLUMNS(* EXCLUDE (snapshot, id))) FROM lake GROUP BY ALL),
postings AS (SELECT * FROM sightings QUALIFY snapshot = max(snapshot) OVER (PARTITION BY id)),
open_postings AS (SELECT * FROM sightings WHERE snapshot = (SELECT max(snapshot) FROM lake)),
posting_terms AS (SELECT postings.*, term FROM postings JOIN terms ON text = job_name),
open_terms AS (SELECT id, term FROM open_postings JOIN terms ON text = job_name),
exploded AS (
    SELECT file_path, snapshot, url, k.entry AS keyword, id, posting_date, opening_date, expiration_date,
           read_cnt, apply_cnt, company_name, title, industry_name, l.clean AS location_name,
           job_type_name, job_mid_name, j.entry AS job_name, experience_level_name,
           required_education_level_name, salary_name, close_type_name, snapshot_date
    FROM dated
    JOIN entries k ON k.text = dated.keyword
    JOIN entries j ON j.text = dated.job_name
    JOIN locations l ON l.text = dated.location_name
),
mart AS (SELECT * EXCLUDE (file_path, snapshot) FROM exploded SEMI JOIN daily USING (snapshot)),
filed AS (
    SELECT * FROM (
        SELECT *, try_strptime(regexp_extract(path, '/(\d{4}/\d\d/\d\d)/', 1), '%Y/%m/%d')::DATE AS day
        FROM lake_files)
    WHERE day IS NOT NULL
),
written_last AS (
    SELECT day, path FROM filed WHERE path LIKE '%.parquet'
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY modified_at DESC, path) = 1
),

-- The collector's log and the raw store.
responses AS (
    SELECT *,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN coalesce(len(json_keys(document, '$.jobs')), 0) = 0 THEN 'no_jobs' END AS reason,
           CASE WHEN regexp_full_match(document->>'$.jobs.total', ' *[+-]?\d+ *')
                THEN try_cast(document->>'$.jobs.total' AS BIGINT) END AS total,
           coalesce(json_extract(document, '$.jobs.job[*]'), []) AS elements
    FROM (SELECT DISTINCT *,
                 (snapshot_ts AT TIME ZONE 'UTC') + INTERVAL 9 HOUR AS local_time,
                 CASE WHEN status = 200 AND json_valid(body) THEN body END AS document
          FROM api_pages)
),
runs AS (
    SELECT run_id, date_trunc('hour', min(local_time)) AS snapshot,
           count(*) FILTER (page = 0 AND reason IS NULL) = 0
               OR count(*) FILTER (reason = 'bad_json') > 0 AS failed
    FROM responses GROUP BY run_id
),
documents AS (
    SELECT DISTINCT ON (path) *,
           CASE WHEN regexp_full_match(run_stamp, '\d{8}([01]\d|2[0-3])')
                THEN try_strptime(run_stamp, '%Y%m%d%H') + INTERVAL 9 HOUR END AS snapshot
    FROM raw_snapshots ORDER BY path, uploaded_at DESC
),
elements AS (
    SELECT NULL::VARCHAR AS path, run_id, page, fetched_at, failed, snapshot, unnest(elements) AS p
    FROM responses JOIN runs USING (run_id)
    UNION ALL
    SELECT path, NULL, NULL, NULL, snapshot IS NULL, snapshot, to_json(unnest(jobs.job)) FROM documents
),
leaves AS (
    SELECT * EXCLUDE (p), snapshot::DATE AS snapshot_date, hour(snapshot)::INT AS snapshot_hour,
           p->>'url' AS url, p->>'keyword' AS keyword, p->>'id' AS id,
           p->>'posting-date' AS posting_date,
           strftime(make_timestamp(1000000 * nullif(regexp_extract(p->>'opening-timestamp', '^ *([+-]?\d{1,11}) *$', 1), '')::BIGINT),
                    '%Y-%m-%dT%H:%M:%SZ') AS opening_date,
           p->>'expiration-date' AS expiration_date,
           try_cast(regexp_extract(p->>'read-cnt', '^ *[+-]?\d+ *$') AS BIGINT) AS read_cnt,
           try_cast(regexp_extract(p->>'apply-cnt', '^ *[+-]?\d+ *$') AS BIGINT) AS apply_cnt,
           p->>'/company/detail/name' AS company_name, p->>'/company/detail/href' AS company_url,
           p->>'/position/title' AS title,
           p->>'/position/industry/code' AS industry_code, p->>'/position/industry/name' AS industry_name,
           p->>'/position/location/code' AS location_code,
           replace(p->>'/position/location/name', '&gt;', '>') AS location_name,
           p->>'/position/job-type/code' AS job_type_code, p->>'/position/job-type/name' AS job_type_name,
           p->>'/position/job-mid-code/code' AS job_mid_code, p->>'/position/job-mid-code/name' AS job_mid_name,
           p->>'/position/job-code/code' AS job_code, p->>'/position/job-code/name' AS job_name,
           p->>'/position/experience-level/code' AS experience_level_code,
           try_cast(regexp_extract(p->>'/position/experience-level/min', '^ *[+-]?\d+ *$') AS INT) AS experience_level_min,
           try_cast(regexp_extract(p->>'/position/experience-level/max', '^ *[+-]?\d+ *$') AS INT) AS experience_level_max,
           p->>'/position/experience-level/name' AS experience_level_name,
           p->>'/position/required-education-level/code' AS required_education_level_code,
           p->>'/position/required-education-level/name' AS required_education_level_name,
           p->>'/salary/code' AS salary_code, p->>'/salary/name' AS salary_name,
           p->>'/close-type/code' AS close_type_code, p->>'/close-type/name' AS close_type_name
    FROM elements
),
kept AS (SELECT * FROM leaves WHERE job_mid_code LIKE '%2%' AND industry_code LIKE '3%'),
flattened AS (
    SELECT path, * EXCLUDE (path, run_id, page, fetched_at, failed, snapshot, snapshot_date, snapshot_hour),
           snapshot_date, snapshot_hour
    FROM kept WHERE NOT failed
),

-- Job seekers, and the open postings whose conditions each of them meets.
seekers AS (
    SELECT * REPLACE (
        nullif(lower(regexp_replace(desired_job, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')), '') AS desired_job,
        nullif(regexp_replace(region, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '') AS region)
    FROM user_profiles
),
seeker_terms AS (SELECT user_id, term FROM user_profiles JOIN terms ON text = skills),
open_provinces AS (
    SELECT id, list(province) AS provinces FROM open_postings LEFT JOIN locations ON text = location_name GROUP BY id
),
eligible AS (
    SELECT user_id, id, desired_job
    FROM seekers, open_postings JOIN open_provinces USING (id)
    WHERE (region IS NULL OR list_contains(provinces, region))
      AND coalesce(years_experience >= experience_level_min, true)
      AND coalesce(education_level >= try_cast(regexp_extract(required_education_level_code, '^ *[+-]?\d+ *$') AS BIGINT), true)
),
matches AS (
    SELECT user_id, id, snapshot_date, posted.day AS posted, closed.day AS deadline
    FROM eligible
    JOIN open_terms USING (id)
    JOIN open_postings USING (id)
    LEFT JOIN days posted ON posted.text = posting_date
    LEFT JOIN days closed ON closed.text = expiration_date
    WHERE term = desired_job
),

-- The score of every user and open posting under each recommender.
keyword_scores AS (
    SELECT user_id, id, count(*)::INT AS score FROM seeker_terms JOIN open_terms USING (term) GROUP BY ALL
),
term_weights AS (
    SELECT term, ln(((SELECT count(*) FROM open_postings) + 1) / (count(*) + 1)) AS weight
    FROM open_terms GROUP BY term
),
tfidf_scores AS (
    SELECT user_id, id, round(sum(u.weight * p.weight) / nullif(max(u.norm * p.norm), 0), 6) AS score
    FROM (SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY user_id)) AS norm
          FROM seeker_terms JOIN term_weights USING (term)) u
    JOIN (SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS norm
          FROM open_terms JOIN term_weights USING (term)) p USING (term)
    GROUP BY user_id, id
    HAVING score > 0
),
vectors AS (
    SELECT text, list(mean ORDER BY dimension) AS vector
    FROM (SELECT text, dimension, avg(value::DOUBLE) AS mean
          FROM terms JOIN term_vectors USING (term), unnest(embedding) WITH ORDINALITY AS cell(value, dimension)
          GROUP BY ALL)
    GROUP BY text
),
embedding_scores AS (
    SELECT user_id, id, round(list_cosine_similarity(u.vector, p.vector), 6) AS score
    FROM user_profiles JOIN vectors u ON u.text = skills, open_postings JOIN vectors p ON p.text = job_name
    WHERE list_dot_product(u.vector, u.vector) > 0 AND list_dot_product(p.vector, p.vector) > 0
)
