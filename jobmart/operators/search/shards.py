"""Shared search utilities for routing queries to item shards and tracking each query's top-k matches."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.ranking import top_k
from jobmart.runtime import get_parallelism, register_pickle_by_value

register_pickle_by_value(__name__)

# Cosine similarities are rounded to six decimals before ranking so that floating-point error cannot break ties.
COSINE_SCALE = 10**6
# Threshold for a query that has fewer than k matches so far.
NO_THRESHOLD = "CAST(NULL AS struct<score: double, id: string>)"

# Takes a shard's items, sorted by id, and returns a function that finds the matches for a batch of queries.
ShardSearchFactory = Callable[[pa.Table], Callable[[pa.Table], pa.Table]]
# Takes queries and items, and returns a predicate over their row indices that tests which pairs may match.
PairFilter = Callable[
    [pa.Table, pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


class SearchMetrics:
    """Accumulators that count candidate query-item pairs (``met``) and fully scored pairs (``scored``)."""

    def __init__(self, spark: SparkSession):
        self.met, self.scored = (spark.sparkContext.accumulator(0) for _ in range(2))

    def count(self, num_candidates: int, num_scored: int) -> None:
        self.met.add(int(num_candidates))
        self.scored.add(int(num_scored))


@dataclass(frozen=True)
class SearchSettings:
    """Partitioning settings for a search. None of them affects the results of an exact search."""

    # Number of terms or vector elements that one task holds in memory.
    values_per_shard: int = 2**21
    queries_per_task: int = 2**18
    meter: SearchMetrics | None = None


def query_key(*columns: str) -> Column:
    """Hash the columns into a compact ``query`` key so that identical queries can be deduplicated."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def top_k_per_query(scored_df: DataFrame, k: int, *group_cols: str) -> DataFrame:
    """Rank each query's scored items and keep the top ``k``."""
    return top_k(scored_df, ["query", *group_cols], [F.desc("score"), "id"], k)


def lookup_by_index(values: Iterable[int], index_col: str) -> Column:
    """Return the element at position ``index_col`` of a small literal array of integers."""
    return F.expr(
        f"array({', '.join(f'{value}L' for value in values)})[int({index_col})]"
    )


def visit_shards(
    queries: DataFrame,
    items: DataFrame,
    visitors: Mapping[int, int],
    open_shard: ShardSearchFactory,
    schema: str,
    settings: SearchSettings,
) -> DataFrame:
    """Return each query's top matches among the items with the same ``shard``.

    ``visitors`` maps each shard to its query count. A hot shard is replicated across several tasks, which
    split its queries. Shards with no queries are filtered out before the shuffle.
    """
    queries_per_task = min(
        math.ceil(sum(visitors.values()) / get_parallelism(items.sparkSession)),
        settings.queries_per_task,
    )
    replica_counts = [
        math.ceil(visitors.get(shard, 0) / queries_per_task)
        for shard in range(max(visitors) + 1)
    ]
    first_task = lookup_by_index(accumulate(replica_counts, initial=0), "shard")
    num_tasks = lookup_by_index(replica_counts, "shard")
    shard_items_df = items.where(f"shard IN ({', '.join(map(str, visitors))})")
    combined_df = shard_items_df.withColumn(
        "task", F.explode(F.sequence(first_task, first_task + num_tasks - 1))
    ).unionByName(
        queries.withColumn("task", first_task + F.pmod(F.xxhash64("query"), num_tasks)),
        allowMissingColumns=True,
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_batches, searcher = [], None
        for batch in batches:
            if num_items := batch["query"].null_count:
                item_batches.append(batch.slice(0, num_items))
            if item_batches and num_items < len(batch):
                shard = pa.Table.from_batches(item_batches).combine_chunks()
                item_batches = []
                searcher = open_shard(shard)
                del shard
                pa.default_memory_pool().release_unused()
            if searcher and num_items < len(batch):
                yield from searcher(pa.table(batch.slice(num_items))).to_batches()

    # Items have a null query key, so they sort first. Sorting in Spark avoids an extra copy in the Python worker.
    partitioned_df = combined_df.repartitionById(
        sum(replica_counts), F.col("task").cast("int")
    ).sortWithinPartitions("query", "id")
    return partitioned_df.drop("shard", "task").mapInArrow(search_partition, schema)


def _searchsorted_ids(ids: pa.ChunkedArray, targets: pa.ChunkedArray) -> np.ndarray:
    """Binary search the sorted ``ids`` for each target's left insertion point, without creating Python strings."""
    positions = np.zeros(len(targets), np.int64)
    for power in reversed(range(len(ids).bit_length())):
        next_positions = np.minimum(positions + 2**power, len(ids))
        positions = np.where(
            np.asarray(pc.less(ids.take(next_positions - 1), targets), bool),
            next_positions,
            positions,
        )
    return positions


class TopKBuffer:
    """Tracks the running top ``k`` items in a shard for each query in a batch.

    The quantized score and the item's index in id order are packed into one integer key, so a larger
    key is always a better match, including tie-breaking. Each query starts from its threshold, a score
    and id from another shard, or if that is null from ``least``, the minimum quantized score.
    """

    def __init__(
        self,
        thresholds: pa.ChunkedArray,
        ids: pa.ChunkedArray,
        k: int,
        scale: int,
        least: int,
    ):
        self._items, self._ticks = len(ids), scale
        scores = pc.struct_field(thresholds, "score")
        threshold_ids = pc.struct_field(thresholds, "id")
        self._entry = np.full(len(thresholds), least * self._items - 1)
        positions = _searchsorted_ids(ids, threshold_ids.drop_null())
        self._entry[np.asarray(scores.is_valid())] = self._key(
            scores.drop_null().to_numpy(), positions
        )
        self._keys = np.repeat(self._entry[:, None], k, axis=1)

    def _key(self, scores: np.ndarray, items: np.ndarray | int) -> np.ndarray:
        return np.rint(scores * self._ticks).astype(np.int64) * self._items + (
            self._items - 1 - items
        )

    def floors(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's current threshold, the rounded score below which no item can enter its top k."""
        return self._keys[queries, -1] // self._items / self._ticks

    def may_enter(
        self,
        queries: np.ndarray,
        upper_bounds: np.ndarray,
        min_item_idx: np.ndarray | int,
    ) -> np.ndarray:
        """Return whether an item at or after ``min_item_idx``, scoring up to its upper bound, could enter the top k."""
        return (
            self._key(upper_bounds + 1e-3 / self._ticks, min_item_idx)
            > self._keys[queries, -1]
        )

    def offer(self, queries: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored pairs into the buffer. Each pair must be offered at most once."""
        keys = self._key(scores, items)
        k = self._keys.shape[1]
        beats_threshold = keys > self._keys[queries, -1]
        updated_queries = np.unique(queries[beats_threshold])
        group_ids = np.concatenate(
            [queries[beats_threshold], np.repeat(updated_queries, k)]
        )
        keys = np.concatenate(
            [keys[beats_threshold], self._keys[updated_queries].ravel()]
        )
        order = np.lexsort((-keys, group_ids))
        self._keys[updated_queries] = keys[order][
            np.searchsorted(group_ids[order], updated_queries)[:, None] + np.arange(k)
        ]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, item indices and rounded scores of the buffered pairs."""
        queries, ranks = np.nonzero(self._keys > self._entry[:, None])
        quantized_scores, reversed_idx = np.divmod(
            self._keys[queries, ranks], self._items
        )
        return queries, self._items - 1 - reversed_idx, quantized_scores / self._ticks
