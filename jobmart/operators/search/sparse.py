"""Exact top-k search over sparse term vectors, by term overlap, Jaccard index or TF-IDF cosine similarity.

Items are hash-partitioned into shards by id, so vectors are not replicated per term and no term is a hot key.
Shards are searched in batches of increasing size. A query's matches from earlier batches set its score threshold
for the next batch, which prunes most posting lists and returns few matches.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobmart.operators.search.postings import SimilarityMeasure, TermIndex
from jobmart.operators.search.shards import (
    NO_THRESHOLD,
    PairFilter,
    SearchSettings,
    top_k_per_query,
    visit_shards,
)
from jobmart.runtime import create_local_df, materialize, splittable

_MATCH_SCHEMA = "query binary, measure string, id string, score double"
_BATCH_GROWTH_FACTOR = 8


def _iter_shard_batches(shards: int) -> Iterator[range]:
    start = 0
    while start < shards:
        yield (batch := range(start, min(max(_BATCH_GROWTH_FACTOR * start, 1), shards)))
        start = batch.stop


def _get_score_thresholds(
    found: DataFrame, k: int, measures: Sequence[SimilarityMeasure]
) -> DataFrame:
    """Return the score and id of each query's k-th best match, in one column per similarity measure."""
    threshold_exprs = (
        F.expr(
            f"max(IF(measure = '{measure.name}', (score, id), NULL)) AS {measure.name}"
        )
        for measure in measures
    )
    return found.where(F.col("rank") == k).groupBy("query").agg(*threshold_exprs)


def find_nearest_by_terms(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    measures: Sequence[SimilarityMeasure],
    allowed: PairFilter | None = None,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the ``k`` most similar items with a positive score for each query and ``measure``.

    Queries and items must have one or more distinct ``terms``. Cosine similarity also needs non-negative ``weights``.
    All measures share the same shuffles and index.
    """
    combined = materialize(items.unionByName(queries, allowMissingColumns=True))
    num_queries, num_item_terms = combined.agg(
        F.count("query"), F.expr("sum(IF(query IS NULL, size(terms), 0))")
    ).first()
    shards = math.ceil(num_item_terms / settings.values_per_shard) if num_queries else 0
    items = combined.where("query IS NULL").select(
        *items.columns, F.expr(f"pmod(xxhash64(id), {shards}) AS shard")
    )
    queries = combined.where("query IS NOT NULL").select(*queries.columns)

    index_factory = partial(
        TermIndex, k=k, measures=measures, allowed=allowed, meter=settings.meter
    )
    found = create_local_df(
        combined.sparkSession, [], StructType.fromDDL(_MATCH_SCHEMA)
    )
    queries_with_thresholds = queries.withColumns(
        {measure.name: F.expr(NO_THRESHOLD) for measure in measures}
    )
    for batch in _iter_shard_batches(shards):
        if batch.start:
            found = materialize(top_k_per_query(found, k, "measure"))
            queries_with_thresholds = queries.join(
                _get_score_thresholds(found, k, measures), "query", "left"
            )
        shard_queries = queries_with_thresholds.withColumn(
            "shard", F.expr(f"explode(sequence({batch.start}L, {batch.stop - 1}))")
        )
        matches = visit_shards(
            shard_queries,
            items,
            dict.fromkeys(batch, num_queries),
            index_factory,
            _MATCH_SCHEMA,
            settings,
        )
        found = found.drop("rank").union(matches)
    return splittable(top_k_per_query(found, k, "measure"))
