"""The data mart: one Parquet row per posting, keyword, job name and location, partitioned by day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobmart.schemas import DAY_KEY_SCHEMA, MART_SCHEMA
from jobmart.sources import files


class Mart(files.PartitionedTable):
    """The mart table. Partitions use the full date, so different years never overwrite each other."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, MART_SCHEMA, DAY_KEY_SCHEMA.names)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the partitions for the given days."""
        return self.read([(day,) for day in days])

    def replace_days(self, rows: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for ``days`` with ``rows``, clearing any day that has no rows."""
        self.replace(rows, [(day,) for day in days])
