"""Two-sided salting that bounds the work per task when both sides of a join are skewed on the same key.

Each join key is split into a grid of tiles by two salt columns. Left rows are hashed to one ``lane``
and replicated to every ``piece``; right rows are hashed to one ``piece`` and replicated to every
``lane``. Each matching pair therefore lands in exactly one tile. Spark's own skew handling is based
on input size, so it misses keys that take only a few megabytes but produce billions of comparisons.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.runtime import materialize, get_parallelism, get_shuffle_partitions

TILE_KEY = ["lane", "piece"]
# Tiles are hashed to tasks unevenly, so run several tasks per core to balance the load.
_TASKS_PER_CORE = 2


class JoinSide(NamedTuple):
    """One side of a join: its DataFrame, its row id column and the target number of rows per tile."""

    rows: DataFrame
    identity: str
    per_tile: int


def tile_by_key(
    left: JoinSide, right: JoinSide, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides with the ``TILE_KEY`` columns, sizing the grid per key. Unmatched keys are dropped.

    The results are co-partitioned by join key and tile. The explicit partition count stops Spark from
    coalescing tiles that are small but expensive to process. Both sides are read twice and should be cheap to read.
    """
    spark = left.rows.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), _TASKS_PER_CORE * get_parallelism(spark)
    )

    def count_salt_buckets(side: JoinSide, alias: str) -> DataFrame:
        return side.rows.groupBy(*keys).agg(
            F.expr(f"ceil(count(*) / {side.per_tile}) AS {alias}")
        )

    bucket_counts = materialize(
        count_salt_buckets(left, "lanes").join(
            count_salt_buckets(right, "pieces"), list(keys)
        )
    )

    def salt_and_repartition(
        side: JoinSide, hashed_column: str, replicated_column: str
    ) -> DataFrame:
        salted = side.rows.join(bucket_counts, list(keys)).selectExpr(
            "* EXCEPT (lanes, pieces)",
            f"pmod(xxhash64({side.identity}), {hashed_column}s) AS {hashed_column}",
            f"explode(sequence(0L, {replicated_column}s - 1)) AS {replicated_column}",
        )
        return salted.repartition(num_partitions, *keys, *TILE_KEY)

    return salt_and_repartition(left, "lane", "piece"), salt_and_repartition(
        right, "piece", "lane"
    )
