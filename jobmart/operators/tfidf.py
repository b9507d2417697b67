"""TF-IDF weights, with the postings as the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_idf(postings: DataFrame) -> DataFrame:
    """Compute ``idf = ln((N + 1) / (df + 1))`` for each ``term`` in the postings' ``terms``.

    A term that appears in every posting has an IDF of zero.
    """
    return (
        postings.select(F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("holders"))
        .withColumn("corpus", postings.agg(F.count("*")).scalar())
        .selectExpr("term", "ln((corpus + 1) / (holders + 1)) AS idf")
    )


def compute_tfidf(documents: DataFrame, key: str, idf: DataFrame) -> DataFrame:
    """Return the distinct ``terms`` and their TF-IDF ``weights`` for each ``key``.

    A term's weight is its frequency in ``terms`` times its ``idf``. Terms without an ``idf`` are
    ignored, and documents with no remaining terms are dropped.
    """
    return (
        documents.select(key, F.explode("terms").alias("term"))
        .groupBy(key, "term")
        .agg(F.count("*").alias("uses"))
        .join(idf, "term")
        .groupBy(key)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(term, uses * idf AS weight))) AS entries"
            )
        )
        .selectExpr(key, "entries.term AS terms", "entries.weight AS weights")
    )
