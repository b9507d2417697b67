"""Flatten raw documents into lake rows. Only upload deduplication requires a shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions.locations import decode_separators
from jobmart.functions.payloads import get_source_field
from jobmart.functions.text import parse_integer, split_and_trim
from jobmart.functions.times import (
    SEOUL_TIMEZONE,
    epoch_to_text,
    parse_run_stamp,
    snapshot_keys,
)
from jobmart.operators.ranking import top_k
from jobmart.schemas import POSTING_FIELDS, STRING


@dataclass(frozen=True)
class CategoryFilter:
    """Filter for the postings loaded into the lake. Defaults to IT jobs in the IT industry.

    Both codes are comma-separated lists. With plain string matching, category ``12`` matches ``2`` and
    industry ``1001,301`` does not match prefix ``3``. This is the default for consistency with
    existing lake data; set ``whole_entries`` to compare each list element instead.
    """

    job_category: str = "2"
    industry_prefix: str = "3"
    whole_entries: bool = False

    def keeps(self, job_mid_code: Column, industry_code: Column) -> Column:
        """Return whether the codes pass the filter. Null codes never pass."""
        if self.whole_entries:
            matches_category = F.array_contains(
                split_and_trim(job_mid_code, ","), self.job_category
            )
            matches_industry = F.exists(
                split_and_trim(industry_code, ","),
                lambda code: code.startswith(self.industry_prefix),
            )
        else:
            matches_category = job_mid_code.contains(self.job_category)
            matches_industry = industry_code.startswith(self.industry_prefix)
        return F.coalesce(matches_category & matches_industry, F.lit(False))

    def keeps_posting(self, posting: Column | str) -> Column:
        """Return whether a posting struct passes the filter."""
        return self.keeps(
            get_source_field(posting, "job_mid_code"),
            get_source_field(posting, "industry_code"),
        )


IT_POSTINGS = CategoryFilter()


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each path, since a rerun overwrites the previous document."""
    return top_k(uploads, ["path"], [F.desc("uploaded_at")], 1).drop("rank")


def with_snapshot_keys(uploads: DataFrame, timezone: str = SEOUL_TIMEZONE) -> DataFrame:
    """Add the snapshot keys parsed from ``run_stamp``; both are null for an invalid stamp."""
    return uploads.withColumns(snapshot_keys(parse_run_stamp("run_stamp"), timezone))


def explode_postings(documents: DataFrame) -> DataFrame:
    """Explode ``jobs.job`` into one ``posting`` per row, keeping the document's other columns."""
    return documents.withColumn("posting", F.explode("jobs.job")).drop("jobs")


def _extract_lake_column(column: str) -> Column:
    data_type, path = POSTING_FIELDS[column]
    value = F.col(f"posting.{path}")
    if column == "opening_date":
        return epoch_to_text(value)
    if column == "location_name":
        return decode_separators(value)
    return value if data_type == STRING else parse_integer(value, data_type)


def flatten_postings(postings: DataFrame) -> DataFrame:
    """Flatten the ``posting`` struct into the lake's 31 columns, followed by any other input columns."""
    passthrough_columns = [name for name in postings.columns if name != "posting"]
    return postings.select(
        *(_extract_lake_column(name).alias(name) for name in POSTING_FIELDS),
        *passthrough_columns,
    )


def build_lake(
    documents: DataFrame, category_filter: CategoryFilter = IT_POSTINGS
) -> DataFrame:
    """Build lake rows from batch or streaming raw documents. Postings are not deduplicated."""
    return flatten_postings(
        explode_postings(documents).where(category_filter.keeps_posting("posting"))
    )
