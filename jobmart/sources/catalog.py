"""Ad hoc SQL over the stored lake and mart."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.sources.lake import Lake
from jobmart.sources.mart import Mart


def register_tables(spark: SparkSession, lake_root: str, mart_root: str) -> None:
    """Register the currently stored data as the temporary views ``lake`` and ``mart``.

    The snapshot keys are partition columns, so filters on them use partition pruning.
    """
    Lake(spark, lake_root).read().createOrReplaceTempView("lake")
    Mart(spark, mart_root).read().createOrReplaceTempView("mart")


def run_sql(spark: SparkSession, sql: str, lake_root: str, mart_root: str) -> DataFrame:
    """Run a SQL query over ``lake`` and ``mart``, refreshing the views first to pick up new partitions."""
    register_tables(spark, lake_root, mart_root)
    return spark.sql(sql)
