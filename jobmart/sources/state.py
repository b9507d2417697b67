"""A keyed merge-on-read table that supports small upserts without a full rewrite."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobmart.operators.ranking import top_k
from jobmart.runtime import create_local_df, splittable
from jobmart.sources.files import VersionStore

# Maximum number of a batch's smallest keys to push down to the Parquet reader as equality predicates.
_MAX_LITERAL_KEYS = 64


class StateTable:
    """A Parquet table with one row per ``key`` and atomic writes.

    Each write stores only the changed rows as a new delta version. Every ``compact_every`` writes,
    the table is compacted into a full base version, which limits the number of deltas a reader merges.
    Files are sorted by key, so lookups can skip irrelevant row groups and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        *key: str,
        compact_every: int = 12,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.compact_every = compact_every
        self._versions = VersionStore(spark, root, slots=2 * compact_every)

    def read(self) -> DataFrame:
        """Read the table as of the last committed write. The result is empty before the first write."""
        if not (latest_version := self._versions.latest()):
            return create_local_df(self.spark, [], self.schema)
        versions = range(
            latest_version - (latest_version - 1) % self.compact_every,
            latest_version + 1,
        )
        base_df, *delta_dfs = (
            self.spark.read.schema(self.schema).parquet(self._versions.folder(n))
            for n in versions
        )
        if not delta_dfs:
            return base_df
        updates_df = reduce(
            DataFrame.union,
            (df.withColumn("layer", F.lit(n)) for n, df in enumerate(delta_dfs)),
        )
        return self._overlaid(
            base_df, top_k(updates_df, self.key, [F.desc("layer")], 1)
        )

    def covering(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the stored rows whose keys occur in ``rows``, pruned by predicate pushdown.

        Keys such as run IDs and dated paths increase over time, so a batch typically has a few late keys
        followed by recent ones. The smallest keys become point lookups and any remaining keys are covered
        by one open-ended range scan, which skips the history in between. Null keys never match.
        """
        if not self._versions.latest():
            return self.read()
        key_col = F.col(self.key[0])
        smallest_keys = [
            value
            for (value,) in rows.select(key_col)
            .dropna()
            .distinct()
            .orderBy(key_col)
            .take(_MAX_LITERAL_KEYS + 1)
        ]
        lookup_keys = smallest_keys[:_MAX_LITERAL_KEYS]
        range_start = smallest_keys[_MAX_LITERAL_KEYS:]
        # Avoid ``isin``: the Parquet reader would prune using only the list's min and max values.
        predicates = [
            *(key_col == value for value in lookup_keys),
            *(key_col >= value for value in range_start),
        ]
        return self.read().where(reduce(or_, predicates, F.lit(False)))

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose keys occur in ``rows``."""
        return self.covering(rows).join(
            splittable(rows.select(*self.key).distinct()), self.key, "left_semi"
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert rows, replacing any stored row with the same key. This operation is idempotent."""
        latest_version = self._versions.latest()
        if latest_version and latest_version % self.compact_every == 0:
            updates_df = self._overlaid(self.read(), updates_df).repartitionByRange(
                *self.key
            )
        self._versions.add(
            updates_df.select(*self.schema.names).sortWithinPartitions(*self.key)
        )

    def _overlaid(self, rows: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = rows.join(updates_df, self.key, "left_anti")
        return unchanged_df.select(*self.schema.names).union(
            updates_df.select(*self.schema.names)
        )
