"""PCA whitening of embeddings.

The covariance matrix is never materialized. Each iteration of the eigensolver in ``subspace`` is one Spark
pass that computes ``X'(XQ)`` for the centered vectors ``X`` and a tall-skinny block ``Q``. Per-partition sums
are combined by tree aggregation with bounded fan-in, so the data collected is bounded regardless of row count.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobmart.llm.batches import (
    build_binary_column,
    lengths_to_offsets,
    flatten_binary_column,
    sum_segments,
)
from jobmart.llm.columns import named
from jobmart.llm.storage import scratch_tables
from jobmart.llm.subspace import compute_leading_eigenpairs
from jobmart.runtime import collect_bounded, create_local_df, register_pickle_by_value

register_pickle_by_value(__name__)

SummandFn = Callable[[np.ndarray], np.ndarray]

_MAX_ABS_VALUE = 1e60
_VALUES_PER_PACK = 2**11
_MAX_BLOCK_VALUES = 2**22
# Number of partial-sum values sent to each task on average, and the maximum collected to the driver.
_VALUES_GATHERED = 2**23
# Variances below this fraction of the largest are indistinguishable from rounding error and are not whitened.
_ZERO_TOLERANCE = 1e-11
_MODEL_DDL = """count long, origin array<double>, shift array<double>, components array<double>, variances array<double>,
    total_variance double, residual double, identity_error double"""


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model. ``components`` has one unit-norm column per entry of ``variances`` (descending).

    The mean is ``origin + shift``, stored as two terms to preserve precision for vectors far from zero.
    ``residual`` measures the accuracy of the eigenpairs. ``identity_error`` is the maximum absolute difference
    between the covariance of the whitened vectors and the identity matrix, computed in a separate pass.
    """

    count: int
    origin: np.ndarray
    shift: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    residual: float = 0.0
    identity_error: float = 0.0

    @property
    def dimensions(self) -> int:
        return len(self.origin)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new directory so that future vectors can be projected into the same space."""
        values = (getattr(self, name) for name in StructType.fromDDL(_MODEL_DDL).names)
        row = [
            value.ravel() if isinstance(value, np.ndarray) else value
            for value in values
        ]
        create_local_df(spark, [row], StructType.fromDDL(_MODEL_DDL)).write.parquet(
            folder
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Whitening":
        """Load a model saved by ``write``. The round trip is lossless."""
        (row,) = collect_bounded(spark.read.schema(_MODEL_DDL).parquet(folder), 1)
        fields = {
            name: np.array(value) if isinstance(value, list) else value
            for name, value in row.asDict().items()
        }
        fields["components"] = fields["components"].reshape(
            len(row.origin), len(row.variances)
        )
        return cls(**fields)


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and all its elements are safe to multiply without overflow. Never null."""
    values = vector.cast("array<double>")
    # array_contains returns null if there is no match and the array contains a null, so this also rejects nulls.
    has_no_missing = ~F.array_contains(values, float("nan"))
    in_range = (F.array_min(values) > -_MAX_ABS_VALUE) & (
        F.array_max(values) < _MAX_ABS_VALUE
    )
    return F.coalesce(has_no_missing & in_range, F.lit(False))


def _extract_valid_vectors(
    vectors: pa.Array,
) -> tuple[np.ndarray, Callable[[int], np.ndarray]]:
    """Return vector lengths (0 where ``is_finite`` fails) and a function that stacks vectors of a given length."""
    raw_lengths = np.asarray(pc.list_value_length(vectors).fill_null(0))
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = raw_lengths * (
        sum_segments(
            ~(np.abs(values) < _MAX_ABS_VALUE), lengths_to_offsets(raw_lengths)
        )
        == 0
    )
    return lengths, lambda length: values[
        np.repeat(lengths == length, raw_lengths)
    ].reshape(-1, length)


def _packed(vectors: DataFrame) -> DataFrame:
    """Pack valid vectors into buffers of raw doubles, grouped by ``length``, so later passes can skip decoding."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, get_matrix = _extract_valid_vectors(batch["vector"])
            for length in np.unique(lengths[lengths > 0]).tolist():
                matrix = get_matrix(length)
                row_offsets = np.append(
                    np.arange(0, len(matrix), max(_VALUES_PER_PACK // length, 1)),
                    len(matrix),
                )
                buffers = build_binary_column(
                    matrix.tobytes(), 8 * length * row_offsets
                )
                yield pa.record_batch(
                    {
                        "length": [length] * len(buffers),
                        "count": np.diff(row_offsets),
                        "pack": buffers,
                    }
                )

    return vectors.mapInArrow(pack, "length long, count long, pack binary")


def _sum_over_vectors(
    packed_df: DataFrame, num_partitions: int, length: int, term: SummandFn, width: int
) -> np.ndarray:
    """Sum ``term`` over all packed vectors in a single pass, returning a ``length`` by ``width`` matrix.

    Each task emits its partial sum as one packed vector, so every level of the tree aggregation uses the same logic.
    """

    def sum_partitions(
        rows: DataFrame, vector_length: int, summand_fn: SummandFn
    ) -> DataFrame:
        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(length * width)
            for batch in batches:
                total += summand_fn(
                    np.frombuffer(flatten_binary_column(batch["pack"])[0]).reshape(
                        -1, vector_length
                    )
                ).ravel()
            yield pa.record_batch({"pack": [total.tobytes()]})

        return rows.mapInArrow(sum_batches, "pack binary")

    partial_sums, fan_in = sum_partitions(packed_df, length, term), max(
        _VALUES_GATHERED // (length * width), 2
    )
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        partial_sums = sum_partitions(
            partial_sums.repartition(num_partitions),
            length * width,
            lambda x: x.sum(axis=0),
        )
    return sum(np.frombuffer(total) for (total,) in partial_sums.collect()).reshape(
        length, width
    )


def fit_whitening(
    rows: DataFrame,
    vector_col: str = "embedding",
    components: int = 16,
    guard: int = 32,
) -> Whitening:
    """Fit a whitening model from the top principal components, using the population covariance.

    Every row is counted, so deduplicate first to weight each distinct vector equally. Null and empty vectors
    are excluded, as are those with a null, non-finite or very large (1e60) element. Only vectors of the most
    common length are used, with ties going to the longest. Zero-variance directions are dropped, so input
    with fewer than two distinct vectors yields no components. Tied variances get an arbitrary orthonormal basis
    of their eigenspace. Other columns are ignored, and the input is scanned only once.
    """
    if components < 1 or guard < 0:
        raise ValueError("components must be positive, and guard not negative")
    with scratch_tables(rows.sparkSession) as write_scratch:
        scratch_df = write_scratch(
            _packed(
                rows.select(named(vector_col).cast("array<double>").alias("vector"))
            )
        )
        length_counts = scratch_df.groupBy("length").agg(F.sum("count").alias("count"))
        dimensions, count = length_counts.orderBy(
            F.desc("count"), F.desc("length")
        ).first() or (0, 0)
        if not count:
            return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
        if dimensions * min(components + guard, dimensions) > _MAX_BLOCK_VALUES:
            raise ValueError(
                f"A block of {components + guard} vectors of {dimensions} dimensions is too large to send"
            )
        packed_df = scratch_df.where(F.col("length") == dimensions).select("pack")
        num_partitions = packed_df.rdd.getNumPartitions()

        def compute_mean(term: SummandFn, width: int) -> np.ndarray:
            return (
                _sum_over_vectors(packed_df, num_partitions, dimensions, term, width)
                / count
            )

        origin = compute_mean(lambda x: x.sum(axis=0), 1)[:, 0]
        shift, second_moments = compute_mean(
            lambda x: np.stack(
                [((x - origin) ** power).sum(axis=0) for power in (1, 2)], 1
            ),
            2,
        ).T

        def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
            def compute_partial_product(x: np.ndarray) -> np.ndarray:
                centered = x - origin
                centered -= shift
                return centered.T @ (centered @ block)

            return compute_mean(compute_partial_product, block.shape[1])

        eigenvalues, eigenvectors, residual = compute_leading_eigenpairs(
            multiply_by_covariance, dimensions, components, guard
        )
        above_tolerance = eigenvalues > _ZERO_TOLERANCE * abs(eigenvalues[0])
        eigenvalues, eigenvectors = (
            eigenvalues[above_tolerance],
            eigenvectors[:, above_tolerance],
        )
        whitening_matrix = eigenvectors / np.sqrt(eigenvalues)
        identity_error = (
            np.abs(
                whitening_matrix.T @ multiply_by_covariance(whitening_matrix)
                - np.eye(len(eigenvalues))
            ).max()
            if len(eigenvalues)
            else 0.0
        )
    total_variance = float((second_moments - shift**2).sum())
    return Whitening(
        count,
        origin,
        shift,
        eigenvectors,
        eigenvalues,
        total_variance,
        residual,
        float(identity_error),
    )


def whiten(
    rows: DataFrame,
    model: Whitening,
    vector_col: str = "embedding",
    output_col: str = "whitened",
) -> DataFrame:
    """Add the whitened vector as ``output_col``, replacing any existing column with that name.

    The result is null for vectors that ``fit_whitening`` would exclude. No shuffle is required.
    """
    # Floating-point rounding in the product depends on memory layout, which differs between fitted and loaded models.
    whitening_matrix = np.ascontiguousarray(model.components / np.sqrt(model.variances))
    origin, shift = model.origin, model.shift

    def project(vectors: pa.Array) -> pa.Array:
        lengths, get_matrix = _extract_valid_vectors(vectors)
        is_valid = (lengths == len(origin)) & (lengths > 0)
        values = (
            ((get_matrix(len(origin)) - origin - shift) @ whitening_matrix).ravel()
            if is_valid.any()
            else np.zeros(0)
        )
        offsets = lengths_to_offsets(is_valid * whitening_matrix.shape[1]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))

    return rows.withColumn(
        output_col,
        F.arrow_udf(project, "array<double>")(named(vector_col).cast("array<double>")),
    )
