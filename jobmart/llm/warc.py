"""Read and write indexed WARC 1.1 archives of web pages.

A dataset is a directory::

    archives/NAME.warc.gz   records, each gzipped separately to allow random access
    index/                  Parquet, one row per record: file, offset, length, URL, digest, etc.

Readers filter the index like any table and pass the result to ``read_records``, which fetches only
those byte ranges. Spark commits the index last, so archives from failed tasks are never read.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.batches import split_batches
from jobmart.llm.columns import named, text_or_empty
from jobmart.llm.storage import (
    task_attempt_filename,
    create,
    resolve_filesystem,
    qualify_path,
)
from jobmart.runtime import (
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
)
from jobmart.sources import files

register_pickle_by_value(__name__)

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "record_id": pa.string(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
    "refers_to": pa.int64(),
}
_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        **_METADATA_FIELDS,
    }
)
_RECORD_SCHEMA = pa.schema({**_METADATA_FIELDS, "payload": pa.binary()})

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_GZIP_WBITS = 31
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length: *(\d+)")


def _schema_to_ddl(schema: pa.Schema) -> str:
    return ", ".join(
        f"`{field.name}` {'long' if field.type == pa.int64() else field.type}"
        for field in schema
    )


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, the standard format in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(page_id: int | None, url: str | None) -> str:
    return quote(url, _URL_PUNCTUATION) if url else f"urn:page:{page_id}"


def _record_id(page_id: int | None, uri: str, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {uri} {digest}')}>"


def _serialize_record(headers: dict, block: bytes) -> bytes:
    header_lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(header_lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    payload = page["payload"]
    uri = _target_uri(page["page_id"], page["url"])
    digest = payload_digest(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], uri, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if page["original_id"] is None:
        return headers, http_headers.encode() + payload
    original_uri = _target_uri(page["original_id"], page["original_url"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(page["original_id"], original_uri, digest),
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page["original_id"],
    }
    return headers | revisit_headers, http_headers.encode()


def _extract_record_metadata(headers: dict, block: bytes) -> dict:
    """Extract the record fields used by the index and the reader. Revisits have HTTP headers but no payload."""
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    length_match = _CONTENT_LENGTH_PATTERN.search(http_headers)
    is_revisit = headers["WARC-Type"] == "revisit"
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "page_id": None if page_id is None else int(page_id),
        "url": headers.get("WARC-Target-URI"),
        "record_type": headers["WARC-Type"],
        "record_id": headers.get("WARC-Record-ID"),
        "payload_digest": headers.get("WARC-Payload-Digest", "").removeprefix("sha1:")
        or None,
        "payload_bytes": (
            (length_match and int(length_match[1])) if is_revisit else len(payload)
        ),
        "refers_to": None if refers_to is None else int(refers_to),
        "payload": None if is_revisit else payload,
    }


def _parse(gzip_member: bytes) -> dict:
    raw_headers, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
        b"\r\n\r\n"
    )
    version, *lines = raw_headers.decode().split("\r\n")
    headers = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/1.")
        or len(body) != int(headers["Content-Length"]) + 4
    ):
        raise ValueError("Not a whole WARC record")
    record = _extract_record_metadata(headers, body[:-4])
    if record["record_type"] == "response" and record[
        "payload_digest"
    ] != payload_digest(record["payload"]):
        raise ValueError(
            f"The payload of {record['record_id']} does not match its digest"
        )
    return record


def _join_original_pages(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original_id`` and ``original_url`` of the lowest-ID page with the same payload.

    The originals are materialized first so Spark knows their size and only shuffles the pages if the
    originals are too large to broadcast.
    """
    hashed_pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = materialize(
        hashed_pages.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.count("*").alias("copies"),
            F.expr("min(IF(page_id IS NULL, NULL, (page_id, url))) AS original"),
        )
        .where("copies > 1")
    )
    return hashed_pages.join(originals, "content", "left").selectExpr(
        "page_id",
        "url",
        "payload",
        "IF(page_id <=> original.page_id, NULL, original.page_id) AS original_id",
        "original.url AS original_url",
    )


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    compression_level: int = 3,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per page to a new dataset at ``path`` and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest integer ID
    is written as a response and the others as revisits of it. Records are timestamped with ``date``,
    which defaults to the current time.

    Null HTML is written as an empty payload. A null or empty URL becomes ``urn:page:ID``, and invalid
    URL characters are percent-encoded. Duplicate rows produce duplicate records. A page with a null ID
    is never the target of a revisit. Empty input produces an empty index. Other columns are ignored.
    Raises ``FileExistsError`` if ``path`` already contains a dataset.
    """
    spark = pages.sparkSession
    root = qualify_path(spark, path)
    if files.exists(spark, f"{root}/index/_SUCCESS"):
        raise FileExistsError(f"{path} already holds archives")
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        relative_path = f"archives/{task_attempt_filename()}.warc.gz"
        warcinfo_headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": timestamp,
            "Content-Type": "application/warc-fields",
        }
        with create(f"{root}/{relative_path}") as archive:
            offset = archive.write(
                zlib.compress(
                    _serialize_record(
                        warcinfo_headers, b"format: WARC File Format 1.1\r\n"
                    ),
                    wbits=_GZIP_WBITS,
                )
            )
            for batch in split_batches(chain([first_batch], batches), "payload"):
                index_rows = []
                for page in batch.to_pylist():
                    record = _build_page_record(page, timestamp)
                    length = archive.write(
                        zlib.compress(
                            _serialize_record(*record), compression_level, _GZIP_WBITS
                        )
                    )
                    index_rows.append(
                        {
                            "file": relative_path,
                            "offset": offset,
                            "length": length,
                            **_extract_record_metadata(*record),
                        }
                    )
                    offset += length
                yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)

    normalized_pages = pages.select(
        named(id_col).cast("long").alias("page_id"),
        named(url_col).cast("string").alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    )
    index = _join_original_pages(normalized_pages, min_revisit_bytes).mapInArrow(
        write_archive, _schema_to_ddl(_INDEX_SCHEMA)
    )
    index.write.mode("append").parquet(f"{root}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset's index, resolving ``file`` to a fully qualified path."""
    root = qualify_path(spark, path)
    index = spark.read.schema(_schema_to_ddl(_INDEX_SCHEMA)).parquet(f"{root}/index")
    return index.withColumn("file", F.concat(F.lit(f"{root}/"), "file"))


def coalesce_byte_ranges(
    ranges: list[tuple[int, int]], max_gap: int, max_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges so that each group can be fetched in a single read."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > max_gap
            or offset + length - group[0][0] > max_bytes
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_records(
    index_rows: DataFrame, max_gap: int = 2**16, max_read_bytes: int = 2**21
) -> DataFrame:
    """Read and parse the records at the ``file``, ``offset`` and ``length`` of the given index rows.

    Rows are sorted, and records at most ``max_gap`` bytes apart are fetched in a single read. Responses
    are validated against their digest, and a corrupt record fails the job. A revisit has a null
    ``payload`` and the length and digest of the payload it references. Duplicate index rows produce
    duplicate records, and rows with a null file, offset or length are skipped.
    """

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, entries in groupby(batch.to_pylist(), itemgetter("file")):
                filesystem, fs_path = resolve_filesystem(file)
                with filesystem.open_input_file(fs_path) as archive:
                    ranges = [(entry["offset"], entry["length"]) for entry in entries]
                    for group in coalesce_byte_ranges(ranges, max_gap, max_read_bytes):
                        start = group[0][0]
                        data = archive.read_at(sum(group[-1]) - start, start)
                        records = [
                            _parse(data[offset - start : offset - start + length])
                            for offset, length in group
                        ]
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    return (
        index_rows.select("file", "offset", "length")
        .dropna()
        .repartitionByRange(
            get_shuffle_partitions(index_rows.sparkSession), "file", "offset"
        )
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_ranges, _schema_to_ddl(_RECORD_SCHEMA))
    )


def read_pages(index_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the given index rows, resolving revisits to the original HTML.

    Each payload is read once, even if multiple requested pages reference it.
    """
    requested_pages = index_rows.selectExpr(
        "page_id", "url", "coalesce(refers_to, page_id) AS source", "payload_digest"
    )
    responses = (
        index.where("record_type = 'response'")
        .withColumnRenamed("page_id", "source")
        .alias("stored")
    )
    join_condition = F.expr(
        "wanted.source <=> stored.source AND wanted.payload_digest = stored.payload_digest"
    )
    matched_responses = responses.join(
        requested_pages.select("source", "payload_digest").distinct().alias("wanted"),
        join_condition,
        "semi",
    )
    payloads = read_records(
        matched_responses.dropDuplicates(["source", "payload_digest"])
    ).withColumnRenamed("page_id", "source")
    joined = requested_pages.alias("wanted").join(
        payloads.alias("stored"), join_condition
    )
    return joined.selectExpr(
        "wanted.page_id", "wanted.url", "CAST(payload AS string) AS html"
    )
