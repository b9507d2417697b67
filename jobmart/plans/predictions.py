"""Models trained on the lake: posting segmentation, application forecasting and role classification."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators import forecast, roles, segments
from jobmart.operators.encoders import MeanOfTerms
from jobmart.operators.recommend import with_descriptions
from jobmart.operators.snapshots import get_all_postings, get_open_postings
from jobmart.sources.tables import read_lake, read_table


def posting_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the open postings into twelve market segments by their jobs and skills."""
    encoder = MeanOfTerms(read_table(spark, data_dir, "term_vectors"))
    return segments.posting_segments(
        get_open_postings(read_lake(spark, data_dir), "job_name"), encoder
    )


def application_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each posting's applications on the latest day from the preceding days."""
    return forecast.application_forecast(read_lake(spark, data_dir))


def infer_main_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each posting's main role from its text, so postings without job names also get a role."""
    postings = get_all_postings(read_lake(spark, data_dir), "job_name", "title")
    return roles.infer_main_role(
        with_descriptions(postings, read_table(spark, data_dir, "posting_details"))
    )
