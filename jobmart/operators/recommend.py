"""Recommend open postings to job seekers.

Recommenders take the open postings (``id``, ``job_name``) and the profiles, and return ``user_id``,
``rank``, ``id`` and ``score``. Users with identical skills share one query. Postings with identical
terms score the same and ties go to the smallest id, so only the first ``k`` of them are searched.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import to_term_set, tokens
from jobmart.operators import tfidf
from jobmart.operators.encoders import Encoder
from jobmart.operators.matching import (
    QUALIFICATION_COLUMNS,
    REQUIREMENT_COLUMNS,
    prepare_seekers,
)
from jobmart.operators.ranking import top_k
from jobmart.operators.search import filters
from jobmart.operators.search.dense import VectorIndex
from jobmart.operators.search.postings import COSINE, JACCARD, SHARED_TERMS
from jobmart.operators.search.shards import SearchSettings, query_key
from jobmart.operators.search.sparse import find_nearest_by_terms
from jobmart.operators.snapshots import latest_aggregates
from jobmart.runtime import create_local_df, materialize, splittable
from jobmart.schemas import STRING, make_struct

DEFAULT_TOP_K = 10
# Posting columns stored in the index so that results can be displayed without reading the lake.
DISPLAY_COLUMNS = ("title", "company_name", "url", "job_name")
TERM_RANKERS = {"keyword": SHARED_TERMS, "tfidf": COSINE}

# The index ranks up to this many postings per term set so that a search can skip duplicates beyond the first k.
_MAX_RANKED_DUPLICATES = 500


def _has_terms() -> Column:
    return F.array_size("terms") > 0


def _prepare_users(profiles: DataFrame, *filter_cols: str) -> DataFrame:
    """Return users with their ``terms`` and a ``query`` key shared by users with the same terms and filters."""
    users = profiles.select(
        "user_id", to_term_set("skills").alias("terms"), *filter_cols
    )
    return users.withColumn("query", query_key("terms", *filter_cols))


def _get_distinct_queries(users: DataFrame) -> DataFrame:
    return users.where(_has_terms()).drop("user_id").distinct()


def _with_terms(postings: DataFrame, *columns: str) -> DataFrame:
    return postings.select("id", to_term_set("job_name").alias("terms"), *columns)


def _limit_duplicates(
    postings: DataFrame, k: int, key_cols: Sequence[str] = ("terms",)
) -> DataFrame:
    return top_k(postings.where(_has_terms()), key_cols, ["id"], k).drop("rank")


def _join_matches_to_users(
    users: DataFrame, matches: DataFrame, *extra_cols: str
) -> DataFrame:
    return (
        users.select("user_id", "query")
        .join(matches, "query")
        .select("user_id", "rank", "id", "score", *extra_cols)
    )


def _with_embeddings(rows: DataFrame, encoder: Encoder) -> DataFrame:
    """Replace ``terms`` with an ``embedding``, computed inline if the encoder supports it, else once per term set."""
    if encode_in_place := getattr(encoder, "in_place", None):
        return materialize(
            rows.withColumn("embedding", encode_in_place("terms")["embedding"]).drop(
                "terms"
            )
        )
    rows = materialize(rows)
    vectors = encoder(rows.select("terms").distinct()).selectExpr(
        "terms", "CAST(embedding AS array<double>)"
    )
    return materialize(rows.join(splittable(vectors), "terms").drop("terms"))


def _embed_queries_and_items(
    queries: DataFrame, items: DataFrame, encoder: Encoder
) -> tuple[DataFrame, DataFrame]:
    embedded = _with_embeddings(
        items.unionByName(queries, allowMissingColumns=True), encoder
    )
    keyed_inputs = (("query", queries), ("id", items))
    return tuple(
        embedded.dropna(subset=key).select(*df.drop("terms").columns, "embedding")
        for key, df in keyed_inputs
    )


def _find_nearest(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float | None,
    settings: SearchSettings,
) -> DataFrame:
    probes = None if recall is None else index.probes_for(queries, k, recall, settings)
    return index.nearest(queries, k, probes, settings=settings)


def recommend_by_terms(
    postings: DataFrame,
    profiles: DataFrame,
    rankers: Collection[str] = tuple(TERM_RANKERS),
    k: int = DEFAULT_TOP_K,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Run several ``TERM_RANKERS`` in a single pass over one index, labelling the results by ``ranker``."""
    users = _prepare_users(profiles)
    corpus = _with_terms(postings)
    measures = [replace(TERM_RANKERS[name], name=name) for name in rankers]
    if any(measure.weighted for measure in measures):
        corpus = materialize(corpus)
        idf = tfidf.compute_idf(corpus)
        queries = tfidf.compute_tfidf(_get_distinct_queries(users), "query", idf)
        items = tfidf.compute_tfidf(_limit_duplicates(corpus, k), "id", idf)
    else:
        queries = _get_distinct_queries(users)
        items = _limit_duplicates(corpus, k)
    matches = find_nearest_by_terms(queries, items, k, measures, settings=settings)
    return _join_matches_to_users(
        users, matches.withColumnRenamed("measure", "ranker"), "ranker"
    )


def by_keyword(
    postings: DataFrame,
    profiles: DataFrame,
    k: int = DEFAULT_TOP_K,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Rank by the number of terms that skills and job names share."""
    recommendations = recommend_by_terms(
        postings, profiles, ["keyword"], k, settings
    ).drop("ranker")
    return recommendations.withColumn("score", F.col("score").cast("int"))


def by_tfidf(
    postings: DataFrame,
    profiles: DataFrame,
    k: int = DEFAULT_TOP_K,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Rank by TF-IDF cosine similarity, which weights rare shared skills above common ones."""
    return recommend_by_terms(postings, profiles, ["tfidf"], k, settings).drop("ranker")


def by_embedding(
    postings: DataFrame,
    profiles: DataFrame,
    encoder: Encoder,
    k: int = DEFAULT_TOP_K,
    recall: float | None = None,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Rank by cosine similarity between skill and job name embeddings, with no term overlap required.

    The search is exact unless ``recall`` sets a target recall for approximate search.
    """
    users = _prepare_users(profiles)
    queries, items = _embed_queries_and_items(
        _get_distinct_queries(users),
        _limit_duplicates(_with_terms(postings), k),
        encoder,
    )
    return _join_matches_to_users(
        users, _find_nearest(VectorIndex.build(items), queries, k, recall, settings)
    )


def build_posting_index(
    postings: DataFrame, encoder: Encoder, previous_index: VectorIndex | None = None
) -> VectorIndex:
    """Index all postings that have an embedding, with their ``DISPLAY_COLUMNS``, for searches with any ``k``."""
    items = _with_terms(postings, *DISPLAY_COLUMNS).where(_has_terms())
    duplicate_ranks = top_k(
        items.select("id", "terms"), ["terms"], ["id"], _MAX_RANKED_DUPLICATES
    )
    items = items.join(
        duplicate_ranks.selectExpr("id", "rank AS among_equals"), "id", "left"
    )
    return VectorIndex.build(_with_embeddings(items, encoder), previous_index)


def _embed_and_search(
    index: VectorIndex,
    queries: DataFrame,
    encoder: Encoder,
    k: int,
    settings: SearchSettings,
    recall: float | None = None,
) -> DataFrame:
    if k <= _MAX_RANKED_DUPLICATES:
        index = index.where(F.col("among_equals") <= k)
    return _find_nearest(index, _with_embeddings(queries, encoder), k, recall, settings)


def recommend_from_index(
    index: VectorIndex,
    profiles: DataFrame,
    encoder: Encoder,
    k: int = DEFAULT_TOP_K,
    settings: SearchSettings = SearchSettings(),
    recall: float | None = None,
) -> DataFrame:
    """Rank like ``by_embedding``, using a ``build_posting_index`` index from the same encoder. Only skills are encoded."""
    users = _prepare_users(profiles)
    return _join_matches_to_users(
        users,
        _embed_and_search(
            index, _get_distinct_queries(users), encoder, k, settings, recall
        ),
    )


def search_by_skill_text(
    index: VectorIndex,
    texts: Sequence[str],
    encoder: Encoder,
    k: int = DEFAULT_TOP_K,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the top indexed postings and their display columns for each ``typed_text``, such as "Python, Spark".

    Only the query texts are encoded. A text with no embedding returns no results.
    """
    queries = create_local_df(
        index.items.sparkSession,
        [(text,) for text in dict.fromkeys(texts)],
        make_struct(typed_text=STRING),
    )
    queries = queries.withColumn("terms", to_term_set("typed_text")).withColumn(
        "query", query_key("terms")
    )
    matches = _embed_and_search(
        index, _get_distinct_queries(queries.drop("typed_text")), encoder, k, settings
    )
    return (
        queries.join(matches, "query")
        .join(index.items, "id")
        .select("typed_text", "rank", "id", *DISPLAY_COLUMNS, "score")
    )


def eligible_by_embedding(
    vacancies: DataFrame,
    profiles: DataFrame,
    encoder: Encoder,
    k: int = DEFAULT_TOP_K,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Rank like ``by_embedding``, restricted to the ``matching.get_vacancies`` rows each user is eligible for."""
    users = _prepare_users(prepare_seekers(profiles), "region", *QUALIFICATION_COLUMNS)
    candidates = _limit_duplicates(
        _with_terms(vacancies, "region", *REQUIREMENT_COLUMNS),
        k,
        ["terms", "region", *REQUIREMENT_COLUMNS],
    )
    queries, items = _embed_queries_and_items(
        _get_distinct_queries(users), candidates, encoder
    )
    index = VectorIndex.build(items, within="region")
    return _join_matches_to_users(
        users, index.nearest(queries, k, allowed=filters.can_apply, settings=settings)
    )


def _append_mentioned_terms(
    rows: DataFrame, key: str, terms_col: str, mentions: DataFrame
) -> DataFrame:
    """Append each key's terms from ``mentions`` to the comma-separated list in ``terms_col``."""
    mentioned_terms = mentions.groupBy(key).agg(F.collect_set("term").alias("extra"))
    return materialize(
        rows.join(mentioned_terms, key, "left").select(
            key, F.concat_ws(",", terms_col, "extra").alias(terms_col)
        )
    )


def recommend_by_extracted_skills(
    postings: DataFrame,
    profiles: DataFrame,
    resumes: DataFrame,
    mentions: DataFrame,
    encoder: Encoder,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Run ``by_embedding`` on the listed terms plus those mentioned in descriptions and resumes.

    ``mentions`` is the output of ``extract_skill_mentions``; no text is scanned here. ``shared_terms`` explains
    each recommendation with the terms common to the user and posting, including those with no embedding.
    """
    resume_owners = resumes.selectExpr("string(resume_id) AS doc_id", "user_id")
    posting_mentions = mentions.where("source = 'posting'").withColumnRenamed(
        "doc_id", "id"
    )
    resume_mentions = mentions.where("source = 'resume'").join(resume_owners, "doc_id")
    postings = _append_mentioned_terms(postings, "id", "job_name", posting_mentions)
    profiles = _append_mentioned_terms(profiles, "user_id", "skills", resume_mentions)
    recommendations = by_embedding(postings, profiles, encoder, k)
    return (
        recommendations.join(
            profiles.select("user_id", to_term_set("skills").alias("skills")), "user_id"
        )
        .join(_with_terms(postings), "id")
        .select(
            *recommendations.columns,
            F.array_intersect("skills", "terms").alias("shared_terms"),
        )
    )


def with_descriptions(postings: DataFrame, details: DataFrame) -> DataFrame:
    """Add each posting's most recently fetched ``description``, if it has one."""
    latest = details.groupBy("id").agg(
        *latest_aggregates("description", snapshot="fetched_at")
    )
    return postings.join(latest, "id", "left")


def by_resume(
    postings: DataFrame,
    resumes: DataFrame,
    text_columns: Sequence[str] = ("title", "job_name", "keyword", "description"),
    k: int = DEFAULT_TOP_K,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Rank by TF-IDF cosine similarity between the full text of a resume and that of a posting."""
    posting_tokens = F.sort_array(tokens(F.concat_ws(" ", *text_columns)))
    corpus = materialize(postings.select("id", posting_tokens.alias("terms")))
    idf = materialize(tfidf.compute_idf(corpus))
    resumes = resumes.withColumn("query", query_key("resume_text"))
    texts = resumes.select("query", "resume_text").distinct()
    queries = tfidf.compute_tfidf(
        texts.withColumn("terms", tokens("resume_text")), "query", idf
    )
    items = tfidf.compute_tfidf(_limit_duplicates(corpus, k), "id", idf)
    matches = find_nearest_by_terms(queries, items, k, [COSINE], settings=settings)
    return resumes.join(matches, "query").select(
        "resume_id", "rank", "user_id", "id", "score"
    )


def similar_postings(
    postings: DataFrame, k: int = 5, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """For each posting, return the top ``k`` postings from other companies by Jaccard similarity of their terms."""
    posting_terms = materialize(
        _with_terms(
            postings.withColumnRenamed("company_name", "company"), "company"
        ).withColumn("query", query_key("terms", "company"))
    )
    # Fetch one extra match because a posting without a company matches itself. Keeping twice that
    # many per term set leaves enough candidates after any single company is excluded.
    search_k = k + 1
    per_company = _limit_duplicates(
        posting_terms.drop("query"), search_k, ["terms", "company"]
    )
    items = _limit_duplicates(per_company, 2 * search_k)
    queries = posting_terms.where(_has_terms()).drop("id").distinct()
    matches = find_nearest_by_terms(
        queries, items, search_k, [JACCARD], filters.other_company, settings
    )
    neighbors = (
        posting_terms.select("id", "query")
        .join(
            matches.selectExpr("query", "id AS similar_id", "score", "rank AS place"),
            "query",
        )
        .where("id <> similar_id")
    )
    return top_k(neighbors, ["id"], ["place"], k).select(
        "id", "rank", "similar_id", "score"
    )
