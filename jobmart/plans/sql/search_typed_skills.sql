WITH typed AS (
    SELECT DISTINCT typed_text, lower(trim(entry)) AS term
    FROM unnest(['Python, Spark, Airflow', '프론트엔드,REACT , react,,운전']) AS texts(typed_text),
         unnest(string_split(typed_text, ',')) AS split(entry)
),
asked AS (
    SELECT typed_text, list(mean ORDER BY dimension) AS vector
    FROM (SELECT typed_text, dimension, avg(value::DOUBLE) AS mean
          FROM typed JOIN term_vectors USING (term), unnest(embedding) WITH ORDINALITY AS cell(value, dimension)
          GROUP BY ALL)
    GROUP BY typed_text
),
scored AS (
    SELECT typed_text, id, title, company_name, url, job_name,
           round(list_cosine_similarity(asked.vector, p.vector), 6) AS score
    FROM asked, open_postings JOIN vectors p ON p.text = job_name
    WHERE list_dot_product(asked.vector, asked.vector) > 0 AND list_dot_product(p.vector, p.vector) > 0
)
SELECT typed_text, row_number() OVER (PARTITION BY typed_text ORDER BY score DESC, id)::INT AS rank,
       * EXCLUDE (typed_text)
FROM scored QUALIFY rank <= 10
