"""Predict a posting's main role from its title and description.

Each word votes for the roles of the other postings that contain it, weighted by how strongly they
agree. The model is a table of counts, so a posting's own label can be subtracted exactly. This
gives leave-one-out predictions from a single training pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import terms, tokens
from jobmart.runtime import materialize

# A word only votes for roles that account for at least this share of its occurrences, so for at most ten roles.
_MIN_SHARE = 0.1
_TITLE_WEIGHT = 4
# Votes are scaled to integers so that their sum does not depend on the order of addition.
_VOTE_SCALE = 1_000_000


def infer_main_role(postings: DataFrame) -> DataFrame:
    """Return each posting's ``listed_role`` (the first term of ``job_name``) and ``predicted_role``.

    A posting with no votes falls back to the most frequent role among the other postings.
    """
    postings = materialize(
        postings.select(
            "id",
            F.get(terms("job_name"), 0).alias("listed_role"),
            F.array_distinct(tokens("title")).alias("title"),
            F.array_distinct(tokens("description")).alias("description"),
        )
    )
    words = postings.selectExpr(
        "id",
        "listed_role",
        f"stack(2, {_TITLE_WEIGHT}, title, 1, description) AS (weight, words)",
    ).selectExpr("id", "listed_role", "weight", "explode_outer(words) AS word")

    labelled = words.dropna().withColumnRenamed("listed_role", "role")
    counts = labelled.groupBy("weight", "word", "role").agg(F.count("*").alias("uses"))
    totals = counts.groupBy("weight", "word").agg(F.sum("uses").alias("total"))
    model = materialize(
        counts.join(totals, ["weight", "word"]).where(
            f"uses >= {_MIN_SHARE} * (total - 1)"
        )
    )

    predictions = (
        words.join(model, ["weight", "word"])
        .selectExpr(
            "id",
            "role",
            "weight",
            "uses - int(role <=> listed_role) AS uses",
            "total - int(listed_role IS NOT NULL) AS total",
        )
        .where(f"uses > 0 AND uses >= {_MIN_SHARE} * total")
        .groupBy("id", "role")
        .agg(
            F.expr(
                f"sum(bigint({_VOTE_SCALE} * weight * pow(uses / (total + 2), 2))) AS votes"
            )
        )
        .groupBy("id")
        .agg(F.expr("min(struct(-votes, role)).role AS voted_role"))
    )

    top_roles = (
        postings.dropna(subset="listed_role")
        .groupBy("listed_role")
        .agg(F.count("*").alias("uses"))
        .orderBy(F.desc("uses"), "listed_role")
        .limit(2)
        .agg(F.expr("collect_list(struct(uses, listed_role AS role))"))
    )
    fallback_sql = """
        array_min(filter(
            transform(commonest, c -> struct(int(c.role <=> listed_role) - c.uses AS lack, c.role AS role)),
            c -> c.lack < 0
        )).role"""
    return (
        postings.select("id", "listed_role", top_roles.scalar().alias("commonest"))
        .join(predictions, "id", "left")
        .selectExpr(
            "id",
            "listed_role",
            f"coalesce(voted_role, {fallback_sql}) AS predicted_role",
        )
    )
