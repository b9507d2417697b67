"""Recommendation queries over the latest snapshot's postings, and the embeddings they use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobmart.jobs import recommendations as jobs
from jobmart.operators import evaluation, recommend, word_vectors
from jobmart.operators.encoders import Encoder, MeanOfTerms
from jobmart.operators.matching import get_vacancies
from jobmart.operators.mentions import extract_skill_mentions
from jobmart.operators.profiles import (
    repairs_to_profiles,
    build_term_dictionary,
    repairs,
)
from jobmart.operators.snapshots import (
    in_snapshots,
    get_open_postings,
    collect_snapshots,
)
from jobmart.operators.word_vectors import Training
from jobmart.runtime import materialize, allocate_shared_dir, splittable
from jobmart.sources.files import replace_table
from jobmart.sources.tables import read_lake, read_profiles, read_table
from jobmart.sources.vectors import PostingIndexStore

# Sample user inputs: one clean, and one with extra whitespace, a duplicate and a non-skill term.
DEFAULT_SKILL_QUERIES = ("Python, Spark, Airflow", "프론트엔드,REACT , react,,운전")


def _open(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return get_open_postings(read_lake(spark, data_dir), "job_name", *columns)


def _load_pretrained_encoder(spark: SparkSession, data_dir: str) -> Encoder:
    return MeanOfTerms(read_table(spark, data_dir, "term_vectors"))


def recommend_by_embedding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
    vector_store: str | None = None,
) -> DataFrame:
    """Publish each user's top ten postings by embedding similarity between skills and job names.

    Calls with the same ``vector_store`` share its vectors and index.
    """
    return jobs.publish_recommendations(
        read_lake(spark, data_dir),
        read_profiles(spark, data_dir),
        encoder or _load_pretrained_encoder(spark, data_dir),
        output_dir or allocate_shared_dir(spark, "recommendations"),
        vector_store=vector_store,
    )


def recommend_approx(
    spark: SparkSession,
    data_dir: str,
    recall: float = 0.96,
    vector_store: str | None = None,
) -> DataFrame:
    """Return each user's approximate top ten postings, probing the fewest index cells that meet the target recall.

    Calls with the same ``vector_store`` share its vectors and index.
    """
    lake = read_lake(spark, data_dir)
    profiles = read_profiles(spark, data_dir)
    return jobs.find_similar_postings(
        lake,
        profiles,
        _load_pretrained_encoder(spark, data_dir),
        vector_store=vector_store,
        recall=recall,
    )


def recommend_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most similar postings among those they are eligible for."""
    return recommend.eligible_by_embedding(
        get_vacancies(read_lake(spark, data_dir)),
        read_profiles(spark, data_dir),
        _load_pretrained_encoder(spark, data_dir),
    )


def recommend_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten postings by term overlap with their skills (the baseline recommender)."""
    return recommend.by_keyword(_open(spark, data_dir), read_profiles(spark, data_dir))


def recommend_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten postings by TF-IDF, which weights rare shared skills above common ones."""
    return recommend.by_tfidf(_open(spark, data_dir), read_profiles(spark, data_dir))


def _train_encoder(
    spark: SparkSession, data_dir: str, training: Training, path: str | None = None
) -> MeanOfTerms:
    path = path or allocate_shared_dir(spark, "term-vectors")
    return MeanOfTerms(
        jobs.publish_term_vectors(read_lake(spark, data_dir), path, training)
    )


def recommend_word2vec(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Return each user's ten most similar postings, using Word2Vec vectors trained on the lake's job names."""
    encoder = _train_encoder(spark, data_dir, training, output_dir)
    return recommend.by_embedding(
        _open(spark, data_dir), read_profiles(spark, data_dir), encoder
    )


def recommend_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
    encoder_id: str | None = None,
) -> DataFrame:
    """Publish the previous snapshot's recommendations, refresh them from stored vectors, and return the changes."""
    root = output_dir or allocate_shared_dir(spark, "refreshed")
    encoder = encoder or _load_pretrained_encoder(spark, data_dir)
    lake = read_lake(spark, data_dir)
    profiles = read_profiles(spark, data_dir)
    *previous_snapshots, latest_snapshot = collect_snapshots(lake)[-2:] or [None]
    for snapshot in (*previous_snapshots, latest_snapshot):
        changes = jobs.refresh_recommendations(
            lake,
            profiles,
            encoder,
            f"{root}/lists",
            f"{root}/vectors",
            snapshot,
            encoder_id=encoder_id,
        )
    previous_postings = get_open_postings(
        lake.where(in_snapshots(previous_snapshots)), "job_name"
    )
    known_job_names = previous_postings.selectExpr(
        "job_name", "true AS known"
    ).distinct()
    known_flags = (
        _open(spark, data_dir)
        .join(splittable(known_job_names), "job_name", "left")
        .select("id", "known")
    )
    reused_expr = "IF(rank IS NULL, NULL, known IS NOT NULL) AS reused"
    return changes.join(splittable(known_flags), "id", "left").selectExpr(
        *changes.columns, reused_expr
    )


def recommend_from_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten postings for each resume by full-text similarity."""
    postings = recommend.with_descriptions(
        _open(spark, data_dir, "title", "keyword"),
        read_table(spark, data_dir, "posting_details"),
    )
    return recommend.by_resume(postings, read_table(spark, data_dir, "resumes"))


def _run_all_recommenders(
    spark: SparkSession,
    data_dir: str,
    postings: DataFrame,
    word2vec: Encoder | None = None,
    profiles: DataFrame | None = None,
) -> dict[str, DataFrame]:
    profiles = read_profiles(spark, data_dir) if profiles is None else profiles
    term_rankings = materialize(recommend.recommend_by_terms(postings, profiles))
    return {
        "embedding": recommend.by_embedding(
            postings, profiles, _load_pretrained_encoder(spark, data_dir)
        ),
        **{
            name: term_rankings.where(f"ranker = '{name}'").drop("ranker")
            for name in recommend.TERM_RANKERS
        },
        **(
            {"word2vec": recommend.by_embedding(postings, profiles, word2vec)}
            if word2vec
            else {}
        ),
    }


def select_recommender(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Evaluate four recommenders and publish results from the one with the most hits on users' desired jobs."""
    root = output_dir or allocate_shared_dir(spark, "selected")
    postings = materialize(_open(spark, data_dir))
    rankings = _run_all_recommenders(
        spark,
        data_dir,
        postings,
        _train_encoder(spark, data_dir, training, f"{root}/term-vectors"),
    )
    return jobs.publish_best_recommender(
        rankings, read_profiles(spark, data_dir), postings, root
    )


def extract_skills(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the known jobs and skills mentioned in descriptions and resumes, flagging those explicitly listed."""
    text_tables = (
        read_table(spark, data_dir, name) for name in ("posting_details", "resumes")
    )
    mentions = extract_skill_mentions(
        read_lake(spark, data_dir), *text_tables, read_profiles(spark, data_dir)
    )
    return replace_table(mentions, output_dir or allocate_shared_dir(spark, "mentions"))


def recommend_by_extracted_skills(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
    k: int = recommend.DEFAULT_TOP_K,
    mentions_dir: str | None = None,
) -> DataFrame:
    """Publish each user's top ``k`` postings by both sides' listed and extracted skills, with the shared skills.

    ``mentions_dir`` may point to the output of a previous ``extract_skills`` run.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("lake_postings", "posting_details", "resumes")
    )
    root = output_dir or allocate_shared_dir(spark, "detailed")
    encoder = encoder or _load_pretrained_encoder(spark, data_dir)
    return jobs.publish_by_extracted_skills(
        *tables, read_profiles(spark, data_dir), encoder, root, k, mentions_dir
    )


def search_typed_skills(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    texts: Sequence[str] = DEFAULT_SKILL_QUERIES,
    k: int = recommend.DEFAULT_TOP_K,
    encoder: Encoder | None = None,
    encoder_id: str | None = None,
) -> DataFrame:
    """Return the ``k`` most similar open postings for each free-text skill query, reusing a persisted index."""
    encoder = encoder or _load_pretrained_encoder(spark, data_dir)
    index_store = PostingIndexStore(
        spark, output_dir or allocate_shared_dir(spark, "vectors"), encoder, encoder_id
    )
    return recommend.search_by_skill_text(
        index_store.store(read_lake(spark, data_dir)), texts, encoder, k
    )


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-user top-ten overlap between the embedding, keyword and TF-IDF recommenders."""
    rankings = _run_all_recommenders(
        spark, data_dir, materialize(_open(spark, data_dir))
    )
    return evaluation.compute_recommender_overlap(
        read_profiles(spark, data_dir), rankings
    )


def recommend_for_repaired_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per user and recommender whether profile repair adds, drops or changes the results, with hit counts."""
    raw_profiles = read_profiles(spark, data_dir)
    postings = materialize(_open(spark, data_dir))
    repaired_profiles = materialize(
        repairs_to_profiles(
            repairs(raw_profiles, build_term_dictionary(read_lake(spark, data_dir)))
        )
    )
    return evaluation.evaluate_profile_revisions(
        raw_profiles,
        repaired_profiles,
        postings,
        lambda all_profiles: _run_all_recommenders(
            spark, data_dir, postings, profiles=all_profiles
        ),
    )


def recommender_accuracy(
    spark: SparkSession, data_dir: str, training: Training = Training()
) -> DataFrame:
    """Measure how often each recommender, given only skills, returns postings for the user's desired job."""
    postings = materialize(_open(spark, data_dir))
    rankings = _run_all_recommenders(
        spark, data_dir, postings, _train_encoder(spark, data_dir, training)
    )
    return evaluation.evaluate_accuracy(
        read_profiles(spark, data_dir), postings, rankings
    )


def similar_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each open posting, return the five postings from other companies with the most similar jobs and skills."""
    return recommend.similar_postings(_open(spark, data_dir, "company_name"))


def embed_texts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Write an embedding for every distinct skill list and job name list."""
    return jobs.publish_text_vectors(
        read_lake(spark, data_dir),
        read_profiles(spark, data_dir),
        encoder or _load_pretrained_encoder(spark, data_dir),
        output_dir or allocate_shared_dir(spark, "text-vectors"),
    )


def learn_term_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Train Word2Vec on the job names, write the vectors, and return each term's five nearest neighbors."""
    return word_vectors.find_nearest_terms(
        _train_encoder(spark, data_dir, training, output_dir).term_vectors
    )
