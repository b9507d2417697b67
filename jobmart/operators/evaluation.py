"""Evaluate recommenders against each other and against job seekers' stated preferences.

Reports take a mapping of recommender name to a DataFrame with ``user_id``, ``rank`` and ``id``.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import normalize_term
from jobmart.operators.market import explode_job_terms


def _union_recommendations(recommendations: Mapping[str, DataFrame]) -> DataFrame:
    labeled_dfs = (
        df.select("user_id", "rank", "id", F.lit(name).alias("ranker"))
        for name, df in recommendations.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def compute_recommender_overlap(
    profiles: DataFrame, recommendations: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the list sizes and the number of shared postings for each user and recommender pair."""
    names = sorted(recommendations)
    ids_by_user = (
        _union_recommendations(recommendations)
        .unionByName(profiles.select("user_id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            *(
                F.collect_list(F.when(F.col("ranker") == name, F.col("id"))).alias(name)
                for name in names
            )
        )
    )
    pairs = [
        F.struct(
            F.lit(a).alias("ranker_a"),
            F.lit(b).alias("ranker_b"),
            F.array_size(a).alias("size_a"),
            F.array_size(b).alias("size_b"),
            F.array_size(F.array_intersect(a, b)).alias("shared"),
        )
        for a, b in combinations(names, 2)
    ]
    return ids_by_user.select("user_id", F.inline(F.array(*pairs)))


def _get_desired_jobs(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "user_id", normalize_term("desired_job").alias("term")
    ).dropna()


def with_hits(
    recommendations: DataFrame, profiles: DataFrame, postings: DataFrame
) -> DataFrame:
    """Add a ``hit`` column indicating whether the recommended posting lists the user's desired job."""
    posting_terms = postings.select("id", explode_job_terms(), F.lit(True).alias("hit"))
    joined = recommendations.join(_get_desired_jobs(profiles), "user_id", "left").join(
        posting_terms, ["id", "term"], "left"
    )
    return joined.select(
        *recommendations.columns, F.coalesce("hit", F.lit(False)).alias("hit")
    )


def diff_recommendations(
    before: DataFrame, after: DataFrame, open_ids: DataFrame
) -> DataFrame:
    """Return the ``change`` type and both ranks for each user and posting in either recommendation set.

    A posting no longer recommended is ``dropped`` if its id is in ``open_ids``, and ``gone`` otherwise.
    """
    change_expr = """CASE WHEN rank IS NOT NULL THEN IF(previous_rank IS NULL, 'entered', 'kept')
                     WHEN is_open THEN 'dropped' ELSE 'gone' END AS change"""
    return (
        before.selectExpr("user_id", "id", "rank AS previous_rank")
        .join(after, ["user_id", "id"], "full")
        .join(open_ids.selectExpr("id", "true AS is_open"), "id", "left")
        .selectExpr("user_id", "id", change_expr, "previous_rank", "rank", "score")
    )


def evaluate_accuracy(
    profiles: DataFrame, postings: DataFrame, recommendations: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute accuracy metrics for skill-based recommendations per recommender and desired job.

    No recommender reads ``desired_job``, so it is held out as the label: a recommended posting is
    a hit if it lists the job. ``hit_rate`` and ``reciprocal_rank`` are averaged over all users who want
    the job, including those with no recommendations. The row with a null ``term`` aggregates all jobs.
    """
    user_metrics = (
        with_hits(_union_recommendations(recommendations), profiles, postings)
        .groupBy("user_id", "ranker")
        .agg(
            F.count("*").alias("listed"),
            F.count_if("hit").alias("hits"),
            F.expr("min(IF(hit, rank, NULL)) AS first_hit"),
        )
    )
    return (
        _get_desired_jobs(profiles)
        .withColumn("ranker", F.explode(F.lit(list(recommendations))))
        .join(user_metrics, ["user_id", "ranker"], "left")
        .groupingSets([["ranker", "term"], ["ranker"]], "ranker", "term")
        .agg(
            F.count("*").alias("users"),
            F.count("listed").alias("served"),
            F.expr("count(first_hit) / count(*) AS hit_rate"),
            F.expr("sum(hits) / sum(listed) AS precision"),
            F.expr("avg(coalesce(1 / first_hit, 0)) AS reciprocal_rank"),
        )
    )


def evaluate_profile_revisions(
    before: DataFrame,
    after: DataFrame,
    postings: DataFrame,
    recommend_fn: Callable[[DataFrame], Mapping[str, DataFrame]],
) -> DataFrame:
    """Compare list sizes and hits before and after a profile revision, per user in ``after`` and recommender.

    ``recommend_fn`` maps profiles to recommendations keyed by recommender name. It receives both versions in
    one DataFrame, so postings are indexed once and unchanged skills are queried once. Hits for both versions
    use the revised desired job. ``outcome`` is ``unserved`` if both lists are empty, ``gained`` if only the
    first is, ``lost`` if only the second is, and otherwise ``same`` or ``changed``, ignoring posting order.
    """

    def tag_version(profiles: DataFrame, revised: bool) -> DataFrame:
        return profiles.withColumn(
            "user_id", F.struct("user_id", F.lit(revised).alias("revised"))
        )

    recommendations = recommend_fn(
        tag_version(before, False).unionByName(tag_version(after, True))
    )
    comparison = (
        with_hits(
            _union_recommendations(recommendations).select("user_id.*", "ranker", "id"),
            after,
            postings,
        )
        .groupBy("user_id", "ranker")
        .agg(
            F.expr("count_if(NOT revised) AS size_before"),
            F.expr("count_if(revised) AS size_after"),
            F.expr("count(*) - size(collect_set(id)) AS shared"),
            F.expr("count_if(hit AND NOT revised) AS hits_before"),
            F.expr("count_if(hit AND revised) AS hits_after"),
        )
    )
    outcome_expr = """CASE WHEN size_before = 0 THEN IF(size_after = 0, 'unserved', 'gained')
                      WHEN size_after = 0 THEN 'lost'
                      WHEN shared = greatest(size_before, size_after) THEN 'same' ELSE 'changed' END"""
    return (
        after.select("user_id", F.explode(F.lit(list(recommendations))).alias("ranker"))
        .join(comparison, ["user_id", "ranker"], "left")
        .fillna(0, comparison.columns[2:])
        .withColumn("outcome", F.expr(outcome_expr))
    )
