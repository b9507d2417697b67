"""The raw store: JSON documents of the form ``{"jobs": {"total": ..., "job": [...]}}``.

The collector writes one document per line and page, filed by snapshot. A run of any size thus
stays splittable and never has to fit into one task. Files that hold one indented document, or an
array of them, are read too. A document's ``source`` is its file, unless it names another.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmart.functions import payloads
from jobmart.functions.times import Snapshot
from jobmart.runtime import create_local_df, get_shuffle_partitions
from jobmart.schemas import (
    SNAPSHOT_KEY_SCHEMA,
    STRING,
    TABLE_SCHEMAS,
    concat_schemas,
    make_struct,
)
from jobmart.sources.documents import ChangeSet, DocumentTable, with_tombstones
from jobmart.sources.files import PartitionedTable

_DOCUMENT_SCHEMA = make_struct(
    source=STRING, jobs=TABLE_SCHEMAS["raw_snapshots"]["jobs"].dataType
)
_LINE_SCHEMA = concat_schemas(make_struct(value=STRING), SNAPSHOT_KEY_SCHEMA)
_LINE_SOURCE_EXPR = """regexp_extract(value, '^[{]"source":"([^"]*)"')"""
_DOCUMENTS_PER_FILE = 32
_POSTINGS_PER_FILE = 2_000


def read_documents(
    spark: SparkSession, *paths: str, multi_line: bool, **options: str
) -> DataFrame:
    """Read the documents under ``paths`` as ``source``, ``jobs`` and any partition columns.

    The schema is explicit, so a document with no postings still parses. A corrupt document
    fails the job, because treating it as empty would delete its rows from the lake.
    """
    reader = spark.read.schema(
        concat_schemas(_DOCUMENT_SCHEMA, make_struct(corrupt=STRING))
    ).options(multiLine=multi_line, columnNameOfCorruptRecord="corrupt", **options)
    file_path = F.col("_metadata.file_path")
    is_corrupt = F.col("corrupt").isNotNull() & F.col("jobs.job").isNull()
    parse_error = F.raise_error(
        F.concat(F.lit("Unreadable raw document in "), file_path)
    )
    documents_df = reader.json(list(paths)).withColumns(
        {
            "source": F.coalesce("source", file_path),
            "jobs": F.when(is_corrupt, parse_error).otherwise(F.col("jobs")),
        }
    )
    return documents_df.drop("corrupt")


def _read_partitioned_documents(
    spark: SparkSession, base: str, paths: list[str], multi_line: bool = False
) -> DataFrame:
    if not paths:
        return create_local_df(
            spark, [], concat_schemas(_DOCUMENT_SCHEMA, SNAPSHOT_KEY_SCHEMA)
        )
    return read_documents(spark, *paths, multi_line=multi_line, basePath=base).drop(
        "bucket"
    )


def export_documents(
    documents: DataFrame,
    snapshots: Collection[Snapshot],
    output_dir: str,
    postings_per_file: int = _POSTINGS_PER_FILE,
) -> DataFrame:
    """Deduplicate the documents of the given snapshots, write them as pretty-printed JSON and read them back.

    One file per document would create millions of small files, so each file holds an array of a few dozen.
    Large documents mean fewer per file: a file ends with the document that brings it to ``postings_per_file``.
    """
    spark = documents.sparkSession
    partition_cols = SNAPSHOT_KEY_SCHEMA.names
    posting_count = F.coalesce(F.array_size("jobs.job.id"), F.lit(0))
    file_count = F.greatest(
        F.count("*") / _DOCUMENTS_PER_FILE, F.sum(posting_count) / postings_per_file
    )
    # Hashing only balances files on average, so oversized ones are split within their partition.
    posting_offset = (
        F.sum(posting_count).over(
            Window.partitionBy(*partition_cols, "file").orderBy("source")
        )
        - posting_count
    )
    # Safe to broadcast: one row per snapshot, so the size is bounded by the date range.
    file_counts_df = documents.groupBy(*partition_cols).agg(
        F.ceil(file_count).alias("files")
    )
    json_arrays_df = (
        documents.join(F.broadcast(file_counts_df), partition_cols)
        .withColumn("file", F.pmod(F.xxhash64("source"), "files"))
        .repartition(get_shuffle_partitions(spark), *partition_cols, "file")
        .dropDuplicates([*partition_cols, "file", "source"])
        .withColumn("piece", F.floor(posting_offset / postings_per_file))
        .groupBy(*partition_cols, "file", "piece")
        .agg(
            F.to_json(
                F.collect_list(F.struct(*_DOCUMENT_SCHEMA.names)), {"pretty": "true"}
            ).alias("value")
        )
    )
    table = PartitionedTable(
        spark, output_dir, _LINE_SCHEMA, partition_cols, "text", maxRecordsPerFile="1"
    )
    table.replace(json_arrays_df, snapshots)
    return _read_partitioned_documents(
        spark, table.root, table.stored_folders(snapshots), multi_line=True
    )


class RawStore:
    """Collector output as JSON Lines, partitioned by snapshot and bucketed by run. Each line records its run ID."""

    def __init__(self, spark: SparkSession, root: str):
        self._lines = DocumentTable(
            spark, root, _LINE_SCHEMA, "text", _LINE_SOURCE_EXPR
        )
        self._parse = partial(_read_partitioned_documents, spark)
        self.log = self._lines.log

    def location(self, snapshot: Snapshot) -> str:
        """Return the partition directory of a snapshot."""
        return self._lines.folder(snapshot)

    def write(
        self, pages: DataFrame, runs: DataFrame, deleted_runs: DataFrame | None = None
    ) -> None:
        """Overwrite the stored pages of ``runs`` and delete those of ``deleted_runs``.

        Runs need ``run_id`` and the snapshot keys; a run present in both inputs is written. ``pages`` also
        needs ``page``, the run's ``total`` and the ``jobs`` JSON string. All other runs are left unchanged.
        """
        json_line = F.format_string(
            '{"source":"%s","page":%s,"jobs":{"total":%s,"job":%s}}',
            "run_id",
            "page",
            "total",
            payloads.unescape_astral("job"),
        )
        lines_df = pages.withColumn(
            "job", payloads.extract_posting_array("jobs")
        ).withColumn("value", json_line)
        run_dfs = (runs, runs.limit(0) if deleted_runs is None else deleted_runs)
        source_dfs = (
            df.withColumn("source", F.col("run_id").cast("string")) for df in run_dfs
        )
        self._lines.replace_documents(lines_df, with_tombstones(*source_dfs))

    def read(self, snapshots: Collection[Snapshot] | None = None) -> DataFrame:
        """Read the documents of the given snapshots (all by default), including their snapshot keys."""
        return self._lines.read(snapshots, self._parse)

    def changes(self, after: int) -> ChangeSet:
        """Return the runs written or deleted since commit ``after``, with their current documents."""
        return self._lines.changes(after, self._parse)
