"""Read and write token ids as flat binary files that a trainer can memory-map.

A dataset is a directory of shards that store the documents in ascending id order::

    shards/NAME.bin    concatenated token ids of the shard's documents, little-endian uint16 or uint32
    shards/NAME.idx    each document's start offset in NAME.bin, then the final end offset, little-endian uint64
    shards/NAME.keys   document ids, as an Arrow stream
    manifest/          Parquet, one row per shard: its name, its sizes and the total sizes of all preceding shards

The manifest is the source of truth for which shards belong to the dataset. Spark commits it last, so
orphaned files from failed or duplicate task attempts are never read.
"""

import json
import math
import os
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobmart.llm.batches import (
    WordCache,
    WordIndex,
    build_binary_column,
    lengths_to_offsets,
    split_batches,
    slice_by_weight,
)
from jobmart.llm.columns import get_id_type, select_id_and_text
from jobmart.llm.storage import (
    task_attempt_filename,
    create,
    resolve_filesystem,
    cache_per_worker,
    qualify_path,
)
from jobmart.llm.tokenizer_spec import (
    byte_alphabet,
    encodes_word_by_word,
    build_latin_word_matcher,
)
from jobmart.runtime import (
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
)
from jobmart.sources import files

register_pickle_by_value(__name__)

_CACHE_BYTES = 64 * 2**20
_TOKENS_PER_BATCH = 2**20
# Per-document overhead for the id and offset, so that empty texts also count toward the shard size.
_BYTES_PER_ROW = 16


class _LibraryEncoder:
    """Encoder backed by the tokenizers library. Caches frequent words if they can be encoded independently."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        self._latin_word = build_latin_word_matcher(spec)
        self._alphabet = byte_alphabet()
        self._tokenize = self._tokenizer.model.tokenize
        self._cache = (
            WordCache(self._encode_each, _CACHE_BYTES)
            if encodes_word_by_word(spec)
            else None
        )

    def _ids(self, text: str) -> list[int]:
        if not (match := self._latin_word(text)):
            return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        # Fast path: calling the model directly costs one fifth as much as running the full pipeline.
        letters = match[1].lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self._alphabet)
        tokens = self._tokenize(letters)
        return [
            token.id
            for token in (tokens + self._tokenize(match[2]) if match[2] else tokens)
        ]

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        return [
            array("I", self._ids(text.decode(errors="replace"))).tobytes()
            for text in texts
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if self._cache:
            data, byte_offsets = self._cache.apply(WordIndex(texts))
        else:
            encoded = self._encode_each(texts.cast(pa.large_binary()).to_pylist())
            data = b"".join(encoded)
            byte_offsets = lengths_to_offsets([len(ids) for ids in encoded])
        return np.frombuffer(data, np.uint32), byte_offsets // 4


def _estimate_num_shards(texts_df: DataFrame, shard_bytes: int) -> int:
    """Return the shard count that averages ``shard_bytes`` of text per shard, or the shuffle partition count if larger."""
    (total_bytes,) = texts_df.agg(
        F.sum(F.octet_length("text").cast("long") + _BYTES_PER_ROW)
    ).first()
    return max(
        math.ceil((total_bytes or 0) / shard_bytes),
        get_shuffle_partitions(texts_df.sparkSession),
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 2**28,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write a new dataset to ``path`` and return its manifest.

    Texts are range-partitioned by id into ``shards`` partitions in a single shuffle. By default, an initial
    pass measures the corpus and allocates one partition per ``shard_bytes``, so task and file sizes do not
    grow with the corpus. Each task streams its partition to its own files and needs no offsets from other
    tasks. The global offsets, ``token_base`` and ``document_base``, are prefix sums over the shards.

    A null or empty text is encoded as just ``end_id``. Every row is written: null ids sort first, and rows
    with the same id are ordered by text hash. Empty input gives an empty manifest. Other columns are
    ignored. Raises ``FileExistsError`` if ``path`` already contains a dataset.
    """
    spark = docs.sparkSession
    root = qualify_path(spark, path)
    if files.exists(spark, f"{root}/manifest/_SUCCESS"):
        raise FileExistsError(f"{path} already holds token files")
    if not 0 <= end_id < 2**32:
        raise ValueError("end_id must be an unsigned 32-bit integer")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    dtype = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else "<u4"
    )
    get_encoder = cache_per_worker(spark, _LibraryEncoder, tokenizer_json)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name = task_attempt_filename()
        num_documents = 0
        num_tokens = 0
        with (
            create(f"{root}/shards/{name}.bin") as token_file,
            create(f"{root}/shards/{name}.idx") as offset_file,
            create(f"{root}/shards/{name}.keys") as key_file,
            pa.ipc.new_stream(
                key_file, first_batch.select(["id"]).schema
            ) as key_writer,
        ):
            offset_file.write(np.zeros(1, "<u8"))
            for batch in split_batches(
                chain([first_batch], batches), limit=_CACHE_BYTES // 8
            ):
                token_ids, offsets = get_encoder().encode(batch["text"])
                token_file.write(
                    np.insert(token_ids, offsets[1:], end_id).astype(dtype)
                )
                offset_file.write(
                    (num_tokens + np.cumsum(np.diff(offsets) + 1)).astype("<u8")
                )
                key_writer.write_batch(batch.select(["id"]))
                num_documents, num_tokens = num_documents + len(
                    batch
                ), num_tokens + len(token_ids) + len(batch)
        shard_stats = {
            "shard": TaskContext.get().partitionId(),
            "name": name,
            "documents": num_documents,
            "tokens": num_tokens,
        }
        yield pa.RecordBatch.from_pylist([shard_stats])

    texts_df = select_id_and_text(docs, id_col, text_col)
    sort_keys = ["id", F.xxhash64("text")]
    shard_stats_df = materialize(
        texts_df.repartitionByRange(
            shards or _estimate_num_shards(texts_df, shard_bytes), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, "shard long, name string, documents long, tokens long")
    )
    cumulative_window = Window.orderBy("shard")
    manifest_df = shard_stats_df.select(
        "*",
        (F.sum("documents").over(cumulative_window) - F.col("documents")).alias(
            "document_base"
        ),
        (F.sum("tokens").over(cumulative_window) - F.col("tokens")).alias("token_base"),
        F.lit(dtype).alias("dtype"),
        F.lit(get_id_type(docs, id_col)).alias("id_type"),
    )
    manifest_df.write.mode("append").parquet(f"{root}/manifest")
    return spark.read.parquet(f"{root}/manifest")


class TokenShard:
    """Random-access reader for one shard. ``shard[i]`` returns the token ids of document ``i``.

    Files on a locally mounted file system are memory-mapped. Others are read by byte range.
    """

    def __init__(self, root: str, name: str, dtype: str):
        self._stem = f"{root}/shards/{name}"
        self._dtype = np.dtype(dtype)
        self._tokens = self._open("bin")
        self.offsets = np.frombuffer(self._open("idx").read_buffer(), "<u8").view(
            np.int64
        )

    def _open(self, extension: str) -> pa.NativeFile:
        file_system, path = resolve_filesystem(f"{self._stem}.{extension}")
        is_local = isinstance(file_system, pyarrow.fs.LocalFileSystem)
        return pa.memory_map(path) if is_local else file_system.open_input_file(path)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        index = range(len(self))[index]
        return self.tokens(self.offsets[index], self.offsets[index + 1])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, ignoring document boundaries."""
        self._tokens.seek(int(start) * self._dtype.itemsize)
        return np.frombuffer(
            self._tokens.read_buffer(int(stop - start) * self._dtype.itemsize),
            self._dtype,
        )

    def keys(self) -> pa.ChunkedArray:
        """Return the document ids in storage order."""
        return pa.ipc.open_stream(self._open("keys")).read_all()["id"]


def read_token_files(
    spark: SparkSession, path: str, id_col: str = "doc_id"
) -> DataFrame:
    """Read a dataset as one row per document, with ``token_ids`` packed as little-endian uint32.

    ``position`` and ``start`` are the zero-based document index and token offset within the whole dataset.
    """
    root = qualify_path(spark, path)
    manifest_df = spark.read.parquet(f"{root}/manifest")
    num_shards, key_type = manifest_df.agg(
        F.count("*"), F.coalesce(F.max("id_type"), F.lit("long"))
    ).first()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = TokenShard(root, entry["name"], entry["dtype"])
            doc_ids = shard.keys()
            for row_slice in slice_by_weight(np.diff(shard.offsets), _TOKENS_PER_BATCH):
                offsets = shard.offsets[row_slice.start : row_slice.stop + 1]
                token_ids = shard.tokens(offsets[0], offsets[-1]).astype("<u4")
                yield pa.record_batch(
                    {
                        "id": doc_ids[row_slice].combine_chunks(),
                        "position": entry["document_base"]
                        + np.arange(row_slice.start, row_slice.stop),
                        "start": entry["token_base"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": build_binary_column(
                            token_ids, (offsets - offsets[0]) * 4
                        ),
                    }
                )

    schema = (
        f"id {key_type}, position long, start long, n_tokens long, token_ids binary"
    )
    return (
        manifest_df.repartition(max(num_shards, 1))
        .mapInArrow(read_shards, schema)
        .withColumnRenamed("id", id_col)
    )
