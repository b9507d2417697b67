"""Jobs that publish recommendations and their embeddings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from jobmart.functions.times import Snapshot
from jobmart.operators import evaluation, recommend
from jobmart.operators.encoders import Encoder, embed_texts, get_encoder_id
from jobmart.operators.mentions import extract_skill_mentions
from jobmart.operators.snapshots import get_all_postings, get_open_postings
from jobmart.operators.word_vectors import Training, learn_term_vectors
from jobmart.runtime import create_local_df, materialize
from jobmart.schemas import LONG, STRING, make_struct
from jobmart.sources.files import get_published_path, read_published, replace_table
from jobmart.sources.vectors import PostingIndexStore, CachedEncoder

_RANKER_SELECTION_SCHEMA = make_struct(ranker=STRING, hits=LONG, chosen=BooleanType())


def find_similar_postings(
    lake_df: DataFrame,
    profiles_df: DataFrame,
    encoder: Encoder,
    snapshot: Snapshot | None = None,
    k: int = recommend.DEFAULT_TOP_K,
    vector_store: str | None = None,
    encoder_id: str | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Return each user's ``k`` most similar postings in a snapshot (the latest by default).

    With a ``vector_store``, only term sets not yet cached for this encoder are encoded, and the snapshot's
    index is persisted there for later runs and text queries. The search is exact unless ``recall`` sets a
    target recall for approximate search.
    """
    if vector_store:
        cached_encoder = CachedEncoder(
            encoder, vector_store, encoder_id or get_encoder_id(encoder)
        )
        index = PostingIndexStore(
            lake_df.sparkSession, vector_store, cached_encoder
        ).store(lake_df, snapshot)
        return recommend.recommend_from_index(
            index, profiles_df, cached_encoder, k, recall=recall
        )
    return recommend.by_embedding(
        get_open_postings(lake_df, "job_name", snapshot=snapshot),
        profiles_df,
        encoder,
        k,
        recall,
    )


def publish_recommendations(
    lake_df: DataFrame,
    profiles_df: DataFrame,
    encoder: Encoder,
    path: str,
    snapshot: Snapshot | None = None,
    k: int = recommend.DEFAULT_TOP_K,
    vector_store: str | None = None,
    encoder_id: str | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Overwrite the recommendations at ``path`` with the ``find_similar_postings`` result, and return the table."""
    return replace_table(
        find_similar_postings(
            lake_df, profiles_df, encoder, snapshot, k, vector_store, encoder_id, recall
        ),
        path,
    )


def publish_by_extracted_skills(
    lake_df: DataFrame,
    details_df: DataFrame,
    resumes_df: DataFrame,
    profiles_df: DataFrame,
    encoder: Encoder,
    root: str,
    k: int = recommend.DEFAULT_TOP_K,
    mentions_path: str | None = None,
) -> DataFrame:
    """Extract skill mentions from job descriptions and resumes, and publish recommendations ranked by them.

    Overwrites the ``mentions`` and ``lists`` tables under ``root``. If ``mentions_path`` points to an
    earlier extraction, it is reused and only ``lists`` is written.
    """
    if mentions_path:
        mentions_df = read_published(lake_df.sparkSession, mentions_path)
    else:
        mentions_df = replace_table(
            extract_skill_mentions(lake_df, details_df, resumes_df, profiles_df),
            f"{root}/mentions",
        )
    recommendations_df = recommend.recommend_by_extracted_skills(
        get_open_postings(lake_df, "job_name"),
        profiles_df,
        resumes_df,
        mentions_df,
        encoder,
        k,
    )
    return replace_table(recommendations_df, f"{root}/lists")


def publish_text_vectors(
    lake_df: DataFrame, profiles_df: DataFrame, encoder: Encoder, path: str
) -> DataFrame:
    """Embed every distinct ``skills`` and ``job_name`` text, and overwrite the table at ``path``."""
    skills_df = profiles_df.select(
        F.lit("skills").alias("source"), F.col("skills").alias("text")
    )
    job_names_df = lake_df.select(F.lit("job_name"), "job_name")
    return replace_table(
        embed_texts(skills_df.union(job_names_df).dropna().distinct(), encoder), path
    )


def publish_term_vectors(
    lake_df: DataFrame, path: str, config: Training = Training()
) -> DataFrame:
    """Train term vectors on all postings and write them in the format that ``MeanOfTerms`` reads."""
    return replace_table(
        learn_term_vectors(get_all_postings(lake_df, "job_name"), config), path
    )


def refresh_recommendations(
    lake_df: DataFrame,
    profiles_df: DataFrame,
    encoder: Encoder,
    path: str,
    vector_store: str | None,
    snapshot: Snapshot | None = None,
    k: int = recommend.DEFAULT_TOP_K,
    encoder_id: str | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Publish a snapshot's recommendations using cached vectors, and return the diff from the previous version.

    Only term sets not yet cached in ``vector_store`` for this encoder are encoded. On failure, the
    previous recommendations remain published.
    """
    previous_path = get_published_path(lake_df.sparkSession, path)
    current_df = publish_recommendations(
        lake_df,
        profiles_df,
        encoder,
        path,
        snapshot,
        k,
        vector_store,
        encoder_id,
        recall,
    )
    previous_df = (
        lake_df.sparkSession.read.parquet(previous_path)
        if previous_path
        else current_df.limit(0)
    )
    return evaluation.diff_recommendations(
        previous_df,
        current_df,
        get_open_postings(lake_df, "job_name", snapshot=snapshot),
    )


def publish_best_recommender(
    ranker_dfs: Mapping[str, DataFrame],
    profiles_df: DataFrame,
    postings_df: DataFrame,
    root: str,
) -> DataFrame:
    """Write each ranker's hit count to ``choice`` and the best ranker's results to ``lists``, under ``root``.

    A hit is a recommended posting that lists the user's desired job. Ties are broken by ranker name, ascending.
    """
    evaluated_dfs = {
        name: materialize(evaluation.with_hits(df, profiles_df, postings_df))
        for name, df in ranker_dfs.items()
    }
    hit_counts = {
        name: evaluated_dfs[name].where("hit").count() for name in sorted(evaluated_dfs)
    }
    best_ranker = max(hit_counts, key=hit_counts.get)
    selection_rows = [
        (name, count, name == best_ranker) for name, count in hit_counts.items()
    ]
    replace_table(
        create_local_df(
            profiles_df.sparkSession, selection_rows, _RANKER_SELECTION_SCHEMA
        ),
        f"{root}/choice",
    )
    best_df = evaluated_dfs[best_ranker].withColumn("ranker", F.lit(best_ranker))
    columns = ("user_id", "rank", "ranker", "id", "double(score) AS score", "hit")
    return replace_table(best_df.selectExpr(*columns), f"{root}/lists")
