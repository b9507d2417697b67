"""Exact deduplication that shuffles only candidate duplicates.

Duplicates are detected with a distributed single-shot Bloom filter (Sanders, Schlag and Müller, 2013):

1. Each partition sorts short fingerprints of its texts and sends them, Golomb-coded, to the owner of
   each fingerprint range. This costs a few bytes per document.
2. Each owner responds to every message with a bitmap of the fingerprints it received more than once.
3. Each partition reads its responses from shared storage and rescans its texts. Texts with a confirmed
   unique fingerprint skip the shuffle. The rest are candidates, which are shuffled and compared byte for byte.

Uniqueness is looked up by fingerprint rather than row position. If the input is partitioned differently
on the second scan, more texts become candidates, but the result is unchanged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.batches import lengths_to_offsets, find_run_offsets
from jobmart.llm.columns import named, text_or_empty
from jobmart.llm.golomb import decode, encode
from jobmart.llm.storage import (
    resolve_filesystem,
    qualify_path,
    scratch_tables,
    create_temp_dir,
)
from jobmart.runtime import (
    materialize,
    get_parallelism,
    register_pickle_by_value,
    splittable,
)

register_pickle_by_value(__name__)

_MESSAGE_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "owner": pa.int64(),
        "count": pa.int64(),
        "code": pa.binary(),
    }
)
_MESSAGE_DDL = "sender long, owner long, count long, code binary"
_FINGERPRINTS_PER_SORT = 2**20
_FINGERPRINTS_PER_OWNER = 2**22
_SENDERS_PER_BUCKET = 8
# Pre-aggregate duplicates within slices of 2**16 input rows to spread a skewed group across many tasks.
_SLICE_BITS = 16


def normalize_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


@dataclass(frozen=True)
class Exchange:
    """Fingerprint exchange protocol over ``owners`` ranges of ``span`` fingerprints each.

    Every message holds at least one fingerprint, so the message count never exceeds the document count.
    """

    owners: int
    span: int

    @classmethod
    def sized_for(
        cls, num_docs: int, false_positive_rate: float, min_owners: int = 1
    ) -> "Exchange":
        """Size the exchange so that unique texts are flagged as candidates at roughly ``false_positive_rate``."""
        num_owners = max(math.ceil(num_docs / _FINGERPRINTS_PER_OWNER), min_owners)
        return cls(
            num_owners,
            min(math.ceil(num_docs / false_positive_rate), 2**62) // num_owners + 1,
        )

    def fingerprint(self, text: Column) -> Column:
        return F.pmod(F.xxhash64(text), F.lit(self.owners * self.span))

    def messages(self, fingerprints: np.ndarray, sender: int) -> pa.RecordBatch:
        """Build one message per owner. Each fingerprint is sent at most twice, which is enough to detect a duplicate."""
        values, counts = np.unique(fingerprints, return_counts=True)
        owners, range_offsets = np.divmod(
            np.repeat(values, np.minimum(counts, 2)), self.span
        )
        run_offsets = find_run_offsets(owners)
        payloads = [
            encode(range_offsets[start:end], self.span)
            for start, end in zip(run_offsets[:-1], run_offsets[1:], strict=True)
        ]
        return pa.record_batch(
            [
                [sender] * len(payloads),
                owners[run_offsets[:-1]],
                np.diff(run_offsets),
                payloads,
            ],
            schema=_MESSAGE_SCHEMA,
        )

    def answers(self, messages: pa.Table) -> pa.Table:
        """Add a duplicate ``bitmap`` to each of one owner's messages. Tasks are stateless, so ``code`` is returned too."""
        counts = messages["count"].to_pylist()
        decoded = [
            decode(*message, self.span)
            for message in zip(messages["code"].to_pylist(), counts, strict=True)
        ]
        _, inverse_indices, occurrences = np.unique(
            np.concatenate(decoded), return_inverse=True, return_counts=True
        )
        flags_per_message = np.split(
            occurrences[inverse_indices] > 1, lengths_to_offsets(counts)[1:-1]
        )
        return messages.append_column(
            "bitmap",
            pa.array([np.packbits(flags).tobytes() for flags in flags_per_message]),
        )

    def cleared(self, responses: list[dict]) -> np.ndarray:
        """Return the sorted fingerprints that the responses confirm as unique, followed by an out-of-range sentinel."""
        unique_chunks = [np.array([self.owners * self.span])]
        for response in responses:
            is_duplicate = np.unpackbits(
                np.frombuffer(response["bitmap"], np.uint8), count=response["count"]
            ).view(bool)
            unique_chunks.append(
                response["owner"] * self.span
                + decode(response["code"], response["count"], self.span)[~is_duplicate]
            )
        return np.sort(np.concatenate(unique_chunks))


def _write_responses(
    texts_df: DataFrame, exchange: Exchange, responses_dir: str
) -> None:
    """Run the fingerprint exchange and write the responses as Parquet, partitioned by sender bucket."""

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId()
        buffer = []
        for batch in batches:
            buffer.append(batch["fingerprint"].to_numpy())
            if sum(map(len, buffer)) >= _FINGERPRINTS_PER_SORT:
                yield exchange.messages(np.concatenate(buffer), sender)
                buffer = []
        if buffer:
            yield exchange.messages(np.concatenate(buffer), sender)

    def build_responses(messages: pa.Table) -> pa.Table:
        return exchange.answers(messages)

    (
        texts_df.select(exchange.fingerprint(F.col("text")).alias("fingerprint"))
        .mapInArrow(build_messages, _MESSAGE_DDL)
        .groupBy("owner")
        .applyInArrow(build_responses, f"{_MESSAGE_DDL}, bitmap binary")
        .withColumn("mailbox", F.expr(f"sender DIV {_SENDERS_PER_BUCKET}"))
        .repartition("mailbox")
        .write.partitionBy("mailbox")
        .parquet(responses_dir)
    )


def _read_responses(responses_dir: str, sender: int) -> list[dict]:
    file_system, bucket_dir = resolve_filesystem(
        f"{responses_dir}/mailbox={sender // _SENDERS_PER_BUCKET}"
    )
    file_infos = file_system.get_file_info(
        pyarrow.fs.FileSelector(bucket_dir, allow_not_found=True)
    )
    paths = [file.path for file in file_infos if file.extension == "parquet"]
    tables = (pq.ParquetFile(path, filesystem=file_system).read() for path in paths)
    return [
        response
        for table in tables
        for response in table.filter(table["sender"].to_numpy() == sender).to_pylist()
    ]


def flag_duplicate_candidates(
    texts_df: DataFrame, false_positive_rate: float
) -> DataFrame:
    """Add a ``suspect`` flag that is true for every duplicate, without shuffling the rows. ``text`` must be non-null."""
    spark = texts_df.sparkSession
    exchange = Exchange.sized_for(
        texts_df.count(), false_positive_rate, get_parallelism(spark)
    )
    responses_dir = qualify_path(
        spark, f"{create_temp_dir(spark, 'fingerprints')}/answers"
    )
    _write_responses(texts_df, exchange, responses_dir)

    def is_candidate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        unique_fingerprints = exchange.cleared(
            _read_responses(responses_dir, TaskContext.get().partitionId())
        )
        for batch in batches:
            fingerprints = batch.to_numpy()
            yield pa.array(
                unique_fingerprints[np.searchsorted(unique_fingerprints, fingerprints)]
                != fingerprints
            )

    is_candidate_udf = F.arrow_udf(is_candidate, "boolean").asNondeterministic()
    return texts_df.withColumn(
        "suspect", is_candidate_udf(exchange.fingerprint(F.col("text")))
    )


def find_exact_duplicate_groups(
    docs: DataFrame,
    false_positive_rate: float = 2**-10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group exact duplicates and return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts of any length are duplicates if they are byte-identical after ``normalize_whitespace``. The smallest
    id in each group is kept. ``false_positive_rate`` trades fingerprint size against the number of unique texts
    that are shuffled; it does not affect the result.

    Null text is treated as an empty string. The output has one row per input row, so empty input returns no rows.
    Identical rows each count toward ``group_size`` and get the same ``kept`` value. A null id is kept only if its
    group has no non-null id. Other columns are ignored.
    """
    if false_positive_rate <= 0:
        raise ValueError("false_alarms must be positive")
    texts_df = docs.select(
        named(id_col).alias("id"),
        normalize_whitespace(text_or_empty(text_col)).alias("text"),
    )
    with scratch_tables(docs.sparkSession) as checkpoint:
        flagged_df = checkpoint(
            flag_duplicate_candidates(texts_df, false_positive_rate).selectExpr(
                "id",
                "sha2(text, 256) AS text_sha256",
                "IF(suspect, text, NULL) AS text",
                f"IF(suspect, monotonically_increasing_id() >> {_SLICE_BITS}, NULL) AS slice",
            )
        )
        partial_groups_df = checkpoint(
            flagged_df.where("slice IS NOT NULL")
            .groupBy("slice", "text_sha256", "text")
            .agg(
                F.expr("collect_list(struct(id)) AS members"),
                F.min("id").alias("least"),
                F.count("*").alias("size"),
            )
        )
        groups_df = partial_groups_df.groupBy("text").agg(
            F.min("least").alias("keep_id"), F.sum("size").alias("group_size")
        )
        candidates_df = partial_groups_df.join(
            splittable(groups_df), "text"
        ).selectExpr("inline(members)", "keep_id", "group_size", "text_sha256")
        unique_df = flagged_df.where("slice IS NULL").selectExpr(
            "id", "id", "1L", "text_sha256"
        )
        is_kept = F.expr("id <=> keep_id AS kept")
        return materialize(
            candidates_df.union(unique_df).select(
                F.col("id").alias(id_col),
                "keep_id",
                "group_size",
                is_kept,
                "text_sha256",
            )
        )


def drop_exact_duplicates(
    docs: DataFrame,
    false_positive_rate: float = 2**-10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate by text, keeping one unmodified row with all its columns per ``find_exact_duplicate_groups`` group."""
    texts_df = docs.select(
        named(id_col).alias("keeper"), text_or_empty(text_col).alias("text")
    )
    canonical_df = find_exact_duplicate_groups(
        texts_df, false_positive_rate, "keeper"
    ).where("kept")
    digest = F.sha2(normalize_whitespace(text_or_empty(text_col)), 256)
    keyed_df = docs.select(
        named(id_col).alias("id"), digest.alias("digest"), F.struct("*").alias("row")
    )
    retained_df = keyed_df.join(
        canonical_df, F.expr("id <=> keeper AND digest = text_sha256"), "left_semi"
    )
    return retained_df.dropDuplicates(["id", "digest"]).select("row.*")
