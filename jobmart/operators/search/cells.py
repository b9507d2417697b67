"""Geometry of an inverted file (IVF) embedding index, which assigns each item to its nearest centroid.

The assignment gives two upper bounds on an item's cosine similarity to a query: the item lies within its cell's
radius of the centroid, and beyond the hyperplane bisecting that centroid and the query's nearest centroid.

An index may be split into partitions (``parts``), each with its own cells. Items are assigned within their
partition, and a query searches only its own partition.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobmart.operators.search.shards import (
    COSINE_SCALE,
    TopKBuffer,
    SearchMetrics,
    PairFilter,
)
from jobmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Sentinel upper bound for cells that must be skipped; lower than any cosine similarity.
UNREACHABLE_SCORE = -2.0

_KMEANS_ITERATIONS = 5
# Each chunk holds about a dozen matrices of the first size in memory, and one of the second.
_VALUES_AT_ONCE, _CEILINGS_AT_ONCE = 2**17, 2**20
# Number of candidates per top-k slot above which it is cheaper to preselect each query's top k before buffering.
_OVERSIZED_CELL_FACTOR = 4
# Added to every upper bound so that rounding never prunes a true match.
_PRUNING_MARGIN = 2 / COSINE_SCALE


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of non-zero vectors of equal dimension to a matrix with L2-normalized rows."""
    matrix = np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_row_chunks(
    rows: int, columns: int, max_values: int = _VALUES_AT_ONCE
) -> Iterator[slice]:
    """Yield row slices of at most ``max_values`` matrix elements each, with a minimum of one row."""
    chunk_size = max(max_values // columns, 1)
    return (slice(start, start + chunk_size) for start in range(0, rows, chunk_size))


def _cosine_to_angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def assign_to_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each unit vector's nearest centroid and the angle to that centroid."""
    nearest = [
        (vectors[chunk] @ centroids.T).argmax(axis=1)
        for chunk in iter_row_chunks(len(vectors), len(centroids))
    ]
    cell_ids = np.concatenate(nearest)
    return cell_ids, _cosine_to_angle((vectors * centroids[cell_ids]).sum(axis=1))


def assign_within_partitions(
    vectors: np.ndarray,
    partition_ids: np.ndarray,
    centroids: np.ndarray,
    centroid_partition_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``assign_to_centroids`` using only the centroids in each vector's partition."""
    cell_ids = np.zeros(len(vectors), np.int64)
    angles = np.zeros(len(vectors))
    for partition_id in np.unique(partition_ids):
        mask = partition_ids == partition_id
        candidate_cells = np.flatnonzero(centroid_partition_ids == partition_id)
        nearest, angles[mask] = assign_to_centroids(
            vectors[mask], centroids[candidate_cells]
        )
        cell_ids[mask] = candidate_cells[nearest]
    return cell_ids, angles


def _order_by_proximity(centroids: np.ndarray) -> np.ndarray:
    """Order centroids by greedy nearest-neighbor traversal so that a query's cells span few shards."""
    unvisited = np.ones(len(centroids), bool)
    order = [0]
    for _ in range(len(centroids) - 1):
        unvisited[order[-1]] = False
        order.append(
            np.where(
                unvisited, centroids @ centroids[order[-1]], UNREACHABLE_SCORE
            ).argmax()
        )
    return centroids[order]


def fit_centroids(sample: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit up to ``max_centroids`` centroids by spherical k-means on a shuffled sample of unit vectors."""
    centroids = sample[:max_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        # Start from a tiny multiple of the previous centroid to avoid a zero vector when members cancel out.
        sums = 1e-9 * centroids
        cell_ids = assign_to_centroids(sample, centroids)[0]
        np.add.at(sums, cell_ids, sample)
        sums = sums[np.unique(cell_ids)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return _order_by_proximity(centroids)


@dataclass(frozen=True)
class Cells:
    """Per-cell index metadata: unit centroid, item count, angular radius and partition id."""

    centroids: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    parts: np.ndarray | int = 0

    def closeness(
        self, vectors: np.ndarray, partition_ids: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return each unit vector's cosine similarity to the centroids of the non-empty cells in its partition."""
        eligible = (self.sizes > 0) & (self.parts == np.expand_dims(partition_ids, -1))
        return np.where(eligible, vectors @ self.centroids.T, UNREACHABLE_SCORE)

    def ceilings(
        self,
        similarities: np.ndarray,
        k: int,
        probes: int | None = None,
        subset: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return an upper bound on the item scores in each cell, optionally for only a ``subset`` of cells.

        With ``probes``, only that many nearest cells are reachable, plus any more needed to cover ``k`` items.
        """
        cosines = similarities[:, subset]
        radii = self.radii[subset]
        boundary_cosines = cosines * np.cos(radii) + np.sqrt(
            np.maximum(1 - cosines**2, 0)
        ) * np.sin(radii)
        radius_bounds = np.where(cosines < np.cos(radii), boundary_cosines, 1)
        gaps = np.sqrt(
            np.maximum(
                2
                - 2
                * self.centroids[similarities.argmax(axis=1)]
                @ self.centroids[subset].T,
                0,
            )
        )
        plane_distances = (similarities.max(axis=1, keepdims=True) - cosines) / (
            gaps + _PRUNING_MARGIN
        )
        plane_bounds = np.sqrt(np.maximum(1 - plane_distances**2, 0))
        reachable = cosines > UNREACHABLE_SCORE
        if probes:
            order = np.argsort(-similarities, axis=1)
            last_rank = np.maximum(
                (np.cumsum(self.sizes[order], axis=1) < k).sum(axis=1, keepdims=True),
                probes - 1,
            )
            farthest_cells = np.take_along_axis(
                order, np.minimum(last_rank, len(self.sizes) - 1), axis=1
            )
            reachable &= cosines >= np.take_along_axis(
                similarities, farthest_cells, axis=1
            )
        return np.where(
            reachable,
            np.minimum(radius_bounds, plane_bounds) + _PRUNING_MARGIN,
            UNREACHABLE_SCORE,
        )


class CellSearcher:
    """Top-k search over one shard of items, which must be sorted by id.

    Each query scans its nearest cell in the shard first, then any other cells that could beat its threshold.
    """

    def __init__(
        self,
        items: pa.Table,
        cells: Cells,
        k: int,
        probes: int | None = None,
        allowed: PairFilter | None = None,
        meter: SearchMetrics | None = None,
    ):
        self.cells = cells
        self.k = k
        self.probes = probes
        self.allowed = allowed
        self.meter = meter
        self.ids = items["id"]
        cell_ids = np.asarray(items["cell"])
        vectors = to_unit_matrix(items["embedding"])
        self.items = items.drop_columns("embedding")
        cell_order = np.argsort(cell_ids, kind="stable")
        self.own, starts = np.unique(cell_ids[cell_order], return_index=True)
        self.members = [
            (item_idx, vectors[item_idx].T)
            for item_idx in np.split(cell_order, starts[1:])
        ]

    def __call__(self, queries: pa.Table) -> pa.Table:
        """Return each query's top-k items among those that beat the threshold in its ``bar`` column."""
        chunks = iter_row_chunks(len(queries), len(self.own), _CEILINGS_AT_ONCE)
        return pa.concat_tables(self._best(queries[chunk]) for chunk in chunks)

    def _best(self, queries: pa.Table) -> pa.Table:
        vectors = to_unit_matrix(queries["embedding"])
        all_query_idx = np.arange(len(queries))
        partition_ids = (
            np.asarray(queries["part"])
            if "part" in queries.column_names
            else np.zeros(len(queries), int)
        )
        nearest_cells = np.zeros(len(queries), int)
        upper_bounds = np.zeros((len(self.own), len(queries)))
        for chunk in iter_row_chunks(len(queries), len(self.cells.sizes)):
            similarities = self.cells.closeness(vectors[chunk], partition_ids[chunk])
            nearest_cells[chunk] = similarities[:, self.own].argmax(axis=1)
            upper_bounds[:, chunk] = self.cells.ceilings(
                similarities, self.k, self.probes, self.own
            ).T

        top_k = TopKBuffer(
            queries["bar"], self.ids, self.k, COSINE_SCALE, least=-COSINE_SCALE
        )
        predicate = self.allowed(queries, self.items) if self.allowed else None
        for is_first_pass in (True, False):
            for cell, (item_idx, item_vectors) in enumerate(self.members):
                pending = all_query_idx[(nearest_cells == cell) == is_first_pass]
                pending = pending[
                    top_k.may_enter(pending, upper_bounds[cell, pending], item_idx[0])
                ]
                for chunk in iter_row_chunks(len(pending), len(item_idx)):
                    self._offer(
                        top_k,
                        pending[chunk],
                        item_idx,
                        vectors[pending[chunk]] @ item_vectors,
                        predicate,
                    )
        query_idx, item_idx, scores = top_k.found()
        return pa.table(
            {
                "query": queries["query"].take(query_idx),
                "id": self.items["id"].take(item_idx),
                "score": scores,
            }
        )

    def _offer(
        self,
        top_k: TopKBuffer,
        query_idx: np.ndarray,
        item_idx: np.ndarray,
        scores: np.ndarray,
        predicate: Callable | None,
    ) -> None:
        """Add the pairs that reach their query's threshold and satisfy ``predicate`` to the top-k buffer."""
        is_candidate = scores >= top_k.floors(query_idx)[:, None] - _PRUNING_MARGIN
        if np.count_nonzero(is_candidate) > _OVERSIZED_CELL_FACTOR * self.k * len(
            query_idx
        ):
            if predicate:
                is_candidate &= predicate(query_idx[:, None], item_idx)
            kth_scores = np.sort(
                np.where(is_candidate, scores, UNREACHABLE_SCORE), axis=1
            )[:, -self.k, None]
            is_candidate &= scores >= kth_scores - _PRUNING_MARGIN
        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(item_idx))
        if predicate:
            allowed = predicate(query_idx[rows], item_idx[columns])
            rows, columns = rows[allowed], columns[allowed]
        top_k.offer(query_idx[rows], item_idx[columns], scores[rows, columns])
        if self.meter:
            self.meter.count(scores.size, scores.size)
