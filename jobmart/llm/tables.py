"""Reader for the corpus tables, which are stored in a single directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``pages``, ``benchmark`` or ``labels`` table as stored."""
    return spark.read.parquet(table_path(data_dir, name))
