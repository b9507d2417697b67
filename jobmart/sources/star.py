"""The mart as a star schema. List columns are not exploded into the facts, so measures are safe to sum.

``facts`` has one row per day and posting. The ``keywords``, ``jobs`` and ``locations`` dimensions each
have one row per value, and a ``<name>_links`` bridge table that maps values to facts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from jobmart.functions.locations import clean_location
from jobmart.functions.text import split_distinct_entries
from jobmart.operators.mart import select_mart_columns
from jobmart.operators.snapshots import (
    get_daily_rows,
    collect_snapshot_dates,
    max_aggregates,
)
from jobmart.runtime import create_local_df, materialize, splittable
from jobmart.schemas import (
    DATE,
    DAY_KEY_SCHEMA,
    LIST_COLUMNS,
    MART_SCHEMA,
    STRING,
    make_struct,
)
from jobmart.sources.files import PartitionedTable
from jobmart.sources.state import StateTable

_FACT_KEY = ["snapshot_date", "id"]
_FACT_SCHEMA = StructType(
    [field for field in MART_SCHEMA if field.name not in LIST_COLUMNS]
)
_DIMENSION_SCHEMA = make_struct(key=BinaryType(), value=STRING)
_BRIDGE_SCHEMA = make_struct(id=STRING, key=BinaryType(), snapshot_date=DATE)
_DIMENSIONS = {"keywords": "keyword", "jobs": "job_name", "locations": "location_name"}


class StarMart:
    """The star schema tables under one directory. Surrogate keys are value hashes, so they are stable across loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.facts = PartitionedTable(
            spark, f"{root}/facts", _FACT_SCHEMA, DAY_KEY_SCHEMA.names
        )
        self.values = {
            name: StateTable(spark, f"{root}/{name}", _DIMENSION_SCHEMA, "key")
            for name in _DIMENSIONS
        }
        self.links = {
            name: PartitionedTable(
                spark, f"{root}/{name}_links", _BRIDGE_SCHEMA, DAY_KEY_SCHEMA.names
            )
            for name in _DIMENSIONS
        }

    def load(self, lake: DataFrame) -> None:
        """Overwrite each day present in ``lake`` with its latest snapshot, leaving other days unchanged.

        Old bridge rows are deleted first and new ones written last, so an interrupted load leaves no orphans.
        """
        daily_df = materialize(select_mart_columns(get_daily_rows(lake)))
        partitions = [(day,) for day in collect_snapshot_dates(daily_df)]
        for bridge in self.links.values():
            if bridge.stored_folders(partitions):
                bridge.replace(
                    create_local_df(self.spark, [], _BRIDGE_SCHEMA), partitions
                )
        facts_df = daily_df.groupBy(*_FACT_KEY).agg(
            *max_aggregates(
                *(name for name in _FACT_SCHEMA.names if name not in _FACT_KEY)
            )
        )
        self.facts.replace(self.facts.clustered(facts_df), partitions)
        for name, column in _DIMENSIONS.items():
            exploded_df = daily_df.select(
                *_FACT_KEY, F.explode(split_distinct_entries(column)).alias("value")
            )
            if column == "location_name":
                exploded_df = exploded_df.withColumn("value", clean_location("value"))
            exploded_df = exploded_df.withColumn("key", F.unhex(F.md5("value")))
            dimension = self.values[name]
            bridge = self.links[name]
            dimension.upsert(
                exploded_df.select(*_DIMENSION_SCHEMA.names)
                .distinct()
                .join(dimension.read(), "key", "left_anti")
            )
            bridge.replace(
                bridge.clustered(exploded_df.select(*_BRIDGE_SCHEMA.names).distinct()),
                partitions,
            )

    def postings(self) -> DataFrame:
        """Return the facts with sorted ``keywords``, ``jobs`` and ``locations`` arrays."""
        postings_df = self.facts.read()
        for name in _DIMENSIONS:
            joined_df = (
                self.links[name]
                .read()
                .join(splittable(self.values[name].read()), "key")
            )
            arrays_df = joined_df.groupBy(*_FACT_KEY).agg(
                F.sort_array(F.collect_list("value")).alias(name)
            )
            postings_df = postings_df.join(arrays_df, _FACT_KEY, "left").withColumn(
                name, F.coalesce(name, F.array())
            )
        return postings_df
