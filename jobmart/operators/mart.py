"""Transform batch or streaming lake rows into mart rows without a shuffle.

The mart has one row per combination of a posting's keywords, job names and locations, about twenty
per posting. Never count its rows or sum its counters, as this fan-out inflates the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions.locations import clean_location
from jobmart.functions.text import split_list
from jobmart.functions.times import SEOUL_TIMEZONE, Snapshot, day_of_text
from jobmart.operators.snapshots import get_daily_rows, get_snapshot_rows
from jobmart.runtime import get_shuffle_partitions, maybe_repartition
from jobmart.schemas import DATE_COLUMNS, LIST_COLUMNS, MART_SCHEMA


def has_all_lists() -> Column:
    """Return whether all list columns are non-null. A lake row with a null list yields no mart rows."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in LIST_COLUMNS))


def select_mart_columns(lake: DataFrame, timezone: str = SEOUL_TIMEZONE) -> DataFrame:
    """Select the mart's columns and parse timestamp strings to dates, leaving list columns unexploded."""
    return lake.select(*MART_SCHEMA.names).withColumns(
        {name: day_of_text(name, timezone) for name in DATE_COLUMNS}
    )


def explode_list(rows: DataFrame, column: str, keep_null: bool = False) -> DataFrame:
    """Explode a list column into one row per element. Null lists are dropped unless ``keep_null`` is set."""
    explode_fn = F.explode_outer if keep_null else F.explode
    return rows.withColumn(column, explode_fn(split_list(column)))


def build_mart(
    lake: DataFrame, keep_incomplete: bool = False, timezone: str = SEOUL_TIMEZONE
) -> DataFrame:
    """Build mart rows from lake rows, which must include a ``snapshot_date`` column.

    With ``keep_incomplete``, a null list is treated as one null element so that no posting is dropped,
    and an added ``incomplete`` column flags the rows that the standard mart excludes.
    """
    rows = select_mart_columns(lake, timezone)
    rows = (
        rows.withColumn("incomplete", ~has_all_lists())
        if keep_incomplete
        else rows.where(has_all_lists())
    )
    # Explode locations first, so that each is cleaned once rather than once per keyword and job.
    rows = explode_list(rows, "location_name", keep_incomplete)
    rows = rows.withColumn("location_name", clean_location("location_name"))
    return explode_list(
        explode_list(rows, "job_name", keep_incomplete), "keyword", keep_incomplete
    )


def build_listing(lake: DataFrame, timezone: str = SEOUL_TIMEZONE) -> DataFrame:
    """Return the mart data for the given lake rows, with list columns left unexploded.

    Dashboards read this format and explode only the list column that they group by.
    """
    return select_mart_columns(lake.where(has_all_lists()), timezone)


def build_daily_listing(lake: DataFrame, timezone: str = SEOUL_TIMEZONE) -> DataFrame:
    """Apply ``build_listing`` to the last snapshot of each day."""
    return build_listing(maybe_repartition(get_daily_rows(lake)), timezone)


def build_snapshot_listing(
    lake: DataFrame, snapshot: Snapshot | None = None, timezone: str = SEOUL_TIMEZONE
) -> DataFrame:
    """Apply ``build_listing`` to one snapshot, by default the latest.

    A snapshot may be concentrated in a few input partitions, so it is repartitioned across all tasks.
    """
    rows = get_snapshot_rows(lake, snapshot).repartition(
        get_shuffle_partitions(lake.sparkSession)
    )
    return build_listing(rows, timezone)


def mart_to_listing(mart: DataFrame) -> DataFrame:
    """Convert stored mart rows to the ``build_listing`` format, for dashboards without lake access."""
    location = F.regexp_replace("location_name", r"^(\S+) ", "$1 > ")
    return mart.withColumn("location_name", F.coalesce(location, F.lit("")))
