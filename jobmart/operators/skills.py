"""Co-occurrence analysis of the jobs and skills listed in postings.

All operators work on baskets: distinct term sets, each weighted by its posting count.
Terms are only combined within a basket, so the cost scales with the number of distinct term sets.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import to_term_set
from jobmart.operators.graph import page_rank
from jobmart.runtime import materialize


def build_baskets(postings: DataFrame) -> DataFrame:
    """Return each distinct, non-empty, sorted ``terms`` set of ``job_name``, with its posting count as ``weight``."""
    baskets = postings.groupBy(to_term_set("job_name").alias("terms")).agg(
        F.count("*").alias("weight")
    )
    return materialize(baskets).where(F.array_size("terms") > 0)


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each ``chosen`` itemset by each of its remaining ``terms``, keeping the later terms as candidates."""
    return prefixes.select(
        "*", F.posexplode("terms").alias("position", "term")
    ).selectExpr(
        "array_append(chosen, term) AS chosen",
        "slice(terms, position + 2, array_size(terms)) AS terms",
        "weight",
    )


def _build_singleton_itemsets(baskets: DataFrame) -> DataFrame:
    return _extend_itemsets(
        baskets.withColumn("chosen", F.array().cast("array<string>"))
    )


def _count_pairs(baskets: DataFrame) -> DataFrame:
    """Count co-occurrences of each sorted term pair as ``together``. A self-pair holds the term's own count."""
    return (
        baskets.select("*", F.posexplode("terms").alias("position", "term_a"))
        .selectExpr(
            "weight",
            "term_a",
            "explode(slice(terms, position + 1, array_size(terms))) AS term_b",
        )
        .groupBy("term_a", "term_b")
        .agg(F.sum("weight").alias("together"))
    )


def skill_pairs(postings: DataFrame, min_postings: int = 5) -> DataFrame:
    """Return term pairs that co-occur in at least ``min_postings`` postings, with their lift and Jaccard index."""
    baskets = build_baskets(postings)
    pair_counts = _count_pairs(baskets).where(F.col("together") >= min_postings)
    term_counts = pair_counts.where("term_a = term_b")
    return (
        pair_counts.where("term_a <> term_b")
        .join(term_counts.selectExpr("term_a", "together AS with_a"), "term_a")
        .join(term_counts.selectExpr("term_b", "together AS with_b"), "term_b")
        .withColumn("total", baskets.agg(F.sum("weight")).scalar())
        .selectExpr(
            "term_a",
            "term_b",
            "together",
            "double(together) * total / (double(with_a) * with_b) AS lift",
            "together / (with_a + with_b - together) AS jaccard",
        )
    )


def frequent_skill_sets(
    postings: DataFrame,
    min_postings: int = 5,
    min_support: float = 0.005,
    max_size: int = 5,
) -> DataFrame:
    """Mine frequent itemsets of 2 to ``max_size`` terms that meet both ``min_postings`` and ``min_support``.

    Itemsets grow one term at a time, and infrequent ones are pruned, as in Apriori. MLlib's FP-growth has no
    size limit and would enumerate every subset of a long term list shared by a few postings.
    """
    baskets = build_baskets(postings)
    total_postings = baskets.agg(F.sum("weight")).first()[0] or 0
    min_count = max(min_postings, math.ceil(round(min_support * total_postings, 9)))

    itemsets_by_size = []
    candidates = _build_singleton_itemsets(baskets)
    for _ in range(max_size):
        counts = candidates.groupBy("chosen").agg(F.sum("weight").alias("postings"))
        frequent = materialize(counts.where(F.col("postings") >= min_count))
        itemsets_by_size.append(frequent)
        if frequent.isEmpty():
            break
        candidates = _extend_itemsets(candidates.join(frequent, "chosen", "left_semi"))
    return (
        reduce(DataFrame.union, itemsets_by_size)
        .where(F.array_size("chosen") > 1)
        .select(
            F.array_join("chosen", ",").alias("terms"),
            F.array_size("chosen").alias("set_size"),
            "postings",
            F.try_divide("postings", F.lit(total_postings)).alias("support"),
        )
    )


def skill_centrality(postings: DataFrame) -> DataFrame:
    """Compute each term's PageRank in the co-occurrence graph, with edges weighted by posting count."""
    edges = _count_pairs(build_baskets(postings)).where("term_a <> term_b")
    return page_rank(edges.toDF("a", "b", "weight")).withColumnRenamed("node", "term")
