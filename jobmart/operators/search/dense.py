"""Cosine similarity search over embeddings, exact or tuned to a target recall, using a persistable index.

The index assigns every item to a cell and groups consecutive cells into shards. A query first searches the shard
of its nearest cell to obtain a threshold, then searches the other shards with a cell that could beat it.
Approximate search does the same, restricted to the query's ``probes`` nearest cells.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobmart.operators.search.cells import (
    Cells,
    CellSearcher,
    iter_row_chunks,
    fit_centroids,
    assign_within_partitions,
    to_unit_matrix,
)
from jobmart.operators.search.shards import (
    NO_THRESHOLD,
    PairFilter,
    SearchSettings,
    top_k_per_query,
    lookup_by_index,
    visit_shards,
)
from jobmart.runtime import (
    collect_bounded,
    create_local_df,
    materialize,
    register_pickle_by_value,
    splittable,
)

register_pickle_by_value(__name__)

# Centroids are fitted on the driver and sent to every task, so both their count and the training sample are capped.
MAX_CELLS, MAX_PARTS = 2**14, 2**10
MAX_SAMPLE_VALUES = 2**23
CALIBRATION_QUERIES = 1_024

_SAMPLE_PER_CELL, _LEAST_SAMPLE_PER_CELL = 32, 8
_MATCH_SCHEMA = "query binary, id string, score double"
_CELL_SCHEMA = "cell long, centroid array<double>, size long, radius double"


def has_nonzero_embedding() -> Column:
    """Return a condition that ``embedding`` is non-null and non-zero, so its cosine similarity is defined."""
    return F.expr("array_min(embedding) < 0 OR array_max(embedding) > 0")


def _partition_id(within: str | None) -> Column:
    return (
        F.pmod(F.xxhash64(within), F.lit(MAX_PARTS))
        if within
        else F.lit(0).cast("long")
    )


def _fit_centroids(
    items: DataFrame, earlier: np.ndarray | None, part: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return about ``sqrt(item count)`` centroids and the partition id of each.

    Each partition gets a proportional share, and at least one. Poor centroids slow down an exact search
    but never change its results.
    """
    count, dimensions, partition_ids = items.agg(
        F.count("*"), F.max(F.array_size("embedding")), F.collect_set(part)
    ).first()
    if not count:
        return np.zeros((0, 0)), np.zeros(0, int)
    max_sample_size = max(MAX_SAMPLE_VALUES // dimensions, _LEAST_SAMPLE_PER_CELL)
    num_cells = min(
        math.isqrt(count), MAX_CELLS, max_sample_size // _LEAST_SAMPLE_PER_CELL
    )
    if (
        earlier is not None
        and earlier.shape[1] == dimensions
        and 2 * len(earlier) >= num_cells
    ):
        return earlier, np.zeros(len(earlier), int)
    sample_size = min(_SAMPLE_PER_CELL * num_cells, max_sample_size)
    hashed_df = items.select(
        F.xxhash64("id").alias("draw"), part.alias("part"), "embedding"
    )
    sample = (
        hashed_df.where(f"pmod(draw, {count}) < {sample_size}")
        .limit(2 * sample_size)
        .toArrow()
        .sort_by("draw")
    )
    vectors = to_unit_matrix(sample["embedding"])
    centroids = {}
    for partition_id in sorted(partition_ids):
        subset = vectors[np.asarray(sample["part"]) == partition_id]
        centroids[partition_id] = (
            fit_centroids(subset, max(num_cells * len(subset) // len(vectors), 1))
            if len(subset)
            else vectors[:1]
        )
    return np.vstack(list(centroids.values())), np.repeat(
        list(centroids), list(map(len, centroids.values()))
    )


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: the ``items`` with non-zero embeddings, each assigned a ``cell``, and the ``cells`` metadata."""

    items: DataFrame
    cells: Cells
    within: str | None = None

    @classmethod
    def build(
        cls,
        items: DataFrame,
        earlier: "VectorIndex | None" = None,
        within: str | None = None,
    ) -> "VectorIndex":
        """Index items by ``embedding``, preserving their other columns. The input is scanned three times.

        Centroids are fitted on a sample of about 32 items per centroid. The centroids of an ``earlier`` index
        over the same kind of vectors are reused instead, until the item count has grown fourfold.

        ``within`` names a column on which searches will require equality. Its values are hashed into
        ``MAX_PARTS`` partitions, so a query scans very few items that it would have to filter out.
        """
        items = items.where(has_nonzero_embedding())
        part = _partition_id(within)
        can_reuse = earlier and not earlier.within and not within
        centroids, centroid_partition_ids = _fit_centroids(
            items, earlier.cells.centroids if can_reuse else None, part
        )

        def assign_cells(embeddings: pa.Array, partition_ids: pa.Array) -> pa.Array:
            assignments = assign_within_partitions(
                to_unit_matrix(embeddings),
                np.asarray(partition_ids),
                centroids,
                centroid_partition_ids,
            )
            return pa.StructArray.from_arrays(assignments, ["cell", "angle"])

        assigned_df = items.withColumn(
            "place",
            F.arrow_udf(assign_cells, "cell bigint, angle double")("embedding", part),
        )
        indexed_df = materialize(assigned_df.select(*items.columns, "place.*"))
        sizes = np.zeros(len(centroids), np.int64)
        radii = np.zeros(len(centroids))
        cell_stats_df = indexed_df.groupBy("cell").agg(F.count("*"), F.max("angle"))
        for cell, size, radius in collect_bounded(cell_stats_df, MAX_CELLS + MAX_PARTS):
            sizes[cell], radii[cell] = size, radius
        return cls(
            indexed_df.drop("angle"),
            Cells(centroids, sizes, radii, centroid_partition_ids),
            within,
        )

    def save(self, folder: str) -> None:
        """Write the index, overwriting any partial write. Items are sorted by cell to enable data skipping."""
        if self.within:
            raise ValueError(
                f"An index that is divided by {self.within} cannot be stored"
            )
        spark, cells = self.items.sparkSession, self.cells
        sorted_df = self.items.repartitionByRange("cell", "id").sortWithinPartitions(
            "cell", "id"
        )
        sorted_df.write.parquet(f"{folder}/items", "overwrite")
        rows = zip(
            range(len(cells.sizes)),
            cells.centroids,
            cells.sizes,
            cells.radii,
            strict=True,
        )
        create_local_df(spark, rows, StructType.fromDDL(_CELL_SCHEMA)).coalesce(
            1
        ).write.parquet(f"{folder}/cells", "overwrite")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        """Load a saved index without refitting centroids or reassigning items."""
        rows = sorted(
            collect_bounded(
                spark.read.schema(_CELL_SCHEMA).parquet(f"{folder}/cells"), MAX_CELLS
            )
        )
        centroids, sizes, radii = (
            np.array([row[name] for row in rows])
            for name in ("centroid", "size", "radius")
        )
        return cls(
            spark.read.parquet(f"{folder}/items"),
            Cells(np.atleast_2d(centroids), sizes, radii),
        )

    def where(self, condition: Column) -> "VectorIndex":
        """Return a filtered index. Each cell must retain all its items, or at least the ``k`` to be requested."""
        return replace(self, items=self.items.where(condition))

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        allowed: PairFilter | None = None,
        settings: SearchSettings = SearchSettings(),
    ) -> DataFrame:
        """Return each query's top ``k`` items by cosine similarity. Exact unless ``probes`` limits the cells."""
        spark = self.items.sparkSession
        queries = queries.where(has_nonzero_embedding())
        empty_df = create_local_df(spark, [], StructType.fromDDL(_MATCH_SCHEMA))
        if not self.cells.sizes.sum():
            return top_k_per_query(empty_df, k)
        if self.within:
            queries = queries.join(
                splittable(self.items.select(self.within).distinct()),
                self.within,
                "left_semi",
            )
        queries = queries.withColumn("part", _partition_id(self.within))
        layout = _Layout.of(self.cells, settings)
        cells, metrics = self.cells, settings.meter
        items = self.items if allowed else self.items.select("id", "embedding", "cell")

        def create_searcher(shard_items: pa.Table) -> CellSearcher:
            return CellSearcher(shard_items, cells, k, probes, allowed, metrics)

        def search_shards(routed_df: DataFrame) -> DataFrame:
            if not (
                query_counts := dict(
                    collect_bounded(routed_df.groupBy("shard").count(), layout.shards)
                )
            ):
                return empty_df
            return visit_shards(
                routed_df,
                layout.items_of(items, query_counts),
                query_counts,
                create_searcher,
                _MATCH_SCHEMA,
                settings,
            )

        first_pass_df = layout.at_home(queries)
        matches_df = top_k_per_query(
            search_shards(first_pass_df.withColumn("bar", F.expr(NO_THRESHOLD))), k
        )
        if layout.shards > 1:
            matches_df = materialize(matches_df)
            thresholds_df = matches_df.where(F.col("rank") == k).selectExpr(
                "query", "(score, id) AS bar"
            )
            extra_matches_df = search_shards(
                layout.elsewhere(
                    first_pass_df.join(thresholds_df, "query", "left"), k, probes
                )
            )
            matches_df = top_k_per_query(
                matches_df.drop("rank").union(extra_matches_df), k
            )
        return splittable(matches_df)

    def probes_for(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        settings: SearchSettings = SearchSettings(),
    ) -> int:
        """Return the minimum number of probes that achieves the target ``recall`` at ``k`` for these queries.

        Recall is measured against exact results for up to ``CALIBRATION_QUERIES`` queries and must meet the target
        by a margin of three standard errors. The probe count therefore adapts to the data's size and distribution.
        """
        if not 0 < recall <= 1:
            raise ValueError("recall must be above 0 and at most 1")
        sample_df = materialize(
            queries.where(has_nonzero_embedding())
            .orderBy(F.xxhash64("query"))
            .limit(CALIBRATION_QUERIES)
        )
        exact_df = self.nearest(sample_df, k, settings=replace(settings, meter=None))
        ground_truth_df = exact_df.join(self.items.select("id", "cell"), "id")
        query_cells = (
            ground_truth_df.groupBy("query")
            .agg(F.collect_list("cell").alias("cells"))
            .join(sample_df, "query")
            .toArrow()
        )
        if not len(query_cells):
            return 1
        # Number of probes needed to reach the cell of each true match.
        required_probes = []
        for vector, cell_ids in zip(
            to_unit_matrix(query_cells["embedding"]),
            query_cells["cells"].to_pylist(),
            strict=True,
        ):
            similarities = self.cells.closeness(vector)
            required_probes.append(
                (similarities > similarities[cell_ids, None]).sum(axis=1) + 1
            )
        for probes in np.unique(np.concatenate(required_probes)).tolist():
            recalls = (np.array(required_probes) <= probes).mean(axis=1)
            if recalls.mean() - 3 * recalls.std() / math.sqrt(len(recalls)) >= recall:
                break
        return probes


@dataclass(frozen=True)
class _Layout:
    """Range partitioning of consecutive cells into shards of ``per_shard`` items. A large cell spans several."""

    cells: Cells
    per_shard: int
    shards: int

    @classmethod
    def of(cls, cells: Cells, settings: SearchSettings) -> "_Layout":
        items_per_shard = max(settings.values_per_shard // cells.centroids.shape[1], 1)
        return cls(
            cells, items_per_shard, math.ceil(cells.sizes.sum() / items_per_shard)
        )

    def _cell_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last cell of each shard."""
        cell_ends = np.cumsum(self.cells.sizes)
        first_slots = np.arange(self.shards) * self.per_shard
        last_slots = np.minimum(first_slots + self.per_shard, cell_ends[-1]) - 1
        return np.searchsorted(cell_ends, first_slots, "right"), np.searchsorted(
            cell_ends, last_slots, "right"
        )

    def _shard(self, key: str) -> Column:
        sizes = self.cells.sizes
        slot = lookup_by_index(np.cumsum(sizes) - sizes, "cell") + F.pmod(
            F.hash(key), lookup_by_index(sizes, "cell")
        )
        return F.floor(slot / self.per_shard)

    def items_of(self, items: DataFrame, shards: dict[int, int]) -> DataFrame:
        """Filter items to the cells covered by ``shards`` and add each item's ``shard``."""
        first_cells, last_cells = self._cell_ranges()
        cell_ids = {
            cell
            for shard in shards
            for cell in range(first_cells[shard], last_cells[shard] + 1)
        }
        return items.where(f"cell IN ({', '.join(map(str, cell_ids))})").withColumn(
            "shard", self._shard("id")
        )

    def at_home(self, queries: DataFrame) -> DataFrame:
        """Route each query to a ``shard`` that covers its nearest cell."""
        if self.shards == 1:
            return queries.withColumn("shard", F.lit(0).cast("long"))
        nearest_cell_udf = self._per_query(
            lambda similarities, _: pa.array(similarities.argmax(axis=1)), "bigint"
        )
        assigned_df = materialize(
            queries.withColumn(
                "cell",
                nearest_cell_udf("embedding", "part", F.lit(None).cast("double")),
            )
        )
        return assigned_df.withColumn("shard", self._shard("query")).drop("cell")

    def elsewhere(self, queries: DataFrame, k: int, probes: int | None) -> DataFrame:
        """Explode each query into one row per other ``shard`` with a cell that could beat its threshold (``bar``)."""
        cells, (first_cells, last_cells) = self.cells, self._cell_ranges()

        def find_candidate_shards(
            similarities: np.ndarray, thresholds: np.ndarray
        ) -> pa.Array:
            cell_mask = cells.ceilings(similarities, k, probes) >= thresholds[:, None]
            prefix_sums = np.pad(np.cumsum(cell_mask, axis=1), ((0, 0), (1, 0)))
            shard_mask = prefix_sums[:, last_cells + 1] > prefix_sums[:, first_cells]
            offsets = np.append(0, shard_mask.sum(axis=1).cumsum()).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, shard_mask.nonzero()[1])

        candidate_shards = self._per_query(find_candidate_shards, "array<bigint>")(
            "embedding", "part", "bar.score"
        )
        other_shards = F.array_remove(candidate_shards, F.col("shard"))
        return materialize(queries.withColumn("shard", other_shards)).withColumn(
            "shard", F.explode("shard")
        )

    def _per_query(
        self, route: Callable[[np.ndarray, np.ndarray], pa.Array], kind: str
    ) -> Callable[..., Column]:
        """Wrap ``route(similarities, thresholds)`` as an Arrow UDF over embedding, partition and threshold columns."""
        cells = self.cells
        width = max(len(self.cells.sizes), self.shards)

        def route_batch(
            embeddings: pa.Array, partitions: pa.Array, scores: pa.Array
        ) -> pa.Array:
            vectors = to_unit_matrix(embeddings)
            partition_ids = np.asarray(partitions)
            thresholds = np.asarray(scores.fill_null(-1.0))
            chunks = iter_row_chunks(len(vectors), width)
            return pa.concat_arrays(
                [
                    route(
                        cells.closeness(vectors[chunk], partition_ids[chunk]),
                        thresholds[chunk],
                    )
                    for chunk in chunks
                ]
            )

        return F.arrow_udf(route_batch, kind)
