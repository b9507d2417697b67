"""Substring deduplication with a count-min sketch prefilter.

Documents are shuffled once into blocks of a few megabytes, and each block is processed in three passes:

1. Build a sketch of the block's word windows. The merged sketches give an upper bound on every count.
2. Emit digests only for the windows that the merged sketch flags as possible duplicates. The digests
   are grouped to confirm the actual duplicates, and the results are returned to the block.
3. Remove the duplicate windows from the block's texts.

The sketch grows with the corpus, so it is never broadcast. Instead, each block sends its nonzero counters
through a ``butterfly`` network, which aggregates them and returns one bit per counter. Digests are routed
the same way. Each block emits a counter or window only once, so a passage in every document causes no skew.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from jobmart.llm.batches import (
    WordIndex,
    build_binary_column,
    lengths_to_offsets,
    split_batches,
    find_run_offsets,
    splitmix64,
    sum_segments,
)
from jobmart.llm.butterfly import MESSAGE_DDL, Butterfly, KeyCodec, concat_bitmaps
from jobmart.llm.columns import named, text_or_empty
from jobmart.runtime import register_pickle_by_value, get_shuffle_partitions
from jobmart.schemas import LONG, make_struct

register_pickle_by_value(__name__)

_SKETCH_ROWS = 2
# About six counters per window in each sketch row, for a false positive rate of roughly 2% on unique windows.
_COUNTERS_PER_TEXT_BYTE = 1
_DIGEST_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8")])
_REMOVAL_SCHEMA = make_struct(
    n_words=LONG,
    n_removed=LONG,
    removed_spans=ArrayType(make_struct(start=LONG, end=LONG)),
)


@dataclass(frozen=True)
class _Layout:
    """Corpus partitioning layout. Each ``network`` node aggregates ``shard_width`` counters per sketch row."""

    window: int
    blocks: int
    network: Butterfly
    shard_width: int

    @classmethod
    def sized_for(
        cls, text_bytes: int, window: int, block_bytes: int, min_blocks: int = 1
    ) -> "_Layout":
        num_blocks = max(min_blocks, math.ceil(text_bytes / block_bytes))
        network = Butterfly.between(num_blocks)
        return cls(
            window,
            num_blocks,
            network,
            math.ceil(text_bytes * _COUNTERS_PER_TEXT_BYTE / network.nodes),
        )

    def counters(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the windows' counter indices for each sketch row. Each shard holds a slice of every row."""
        width = self.network.nodes * self.shard_width
        for row in range(_SKETCH_ROWS):
            shard, column = np.divmod(
                splitmix64(hashes + row) % width, self.shard_width
            )
            yield ((shard * _SKETCH_ROWS + row) * self.shard_width + column).astype(
                np.int64
            )

    @property
    def counter_keys(self) -> KeyCodec:
        return KeyCodec(
            _delta_encode,
            _delta_decode,
            np.argsort,
            lambda counters, _: counters // (_SKETCH_ROWS * self.shard_width),
        )


def _delta_encode(ascending: np.ndarray) -> bytes:
    """Delta-encode sorted integers, split the deltas into byte planes and compress them with zstd."""
    byte_planes = (
        np.diff(ascending, prepend=0)
        .astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)
        .T.tobytes()
    )
    return len(byte_planes).to_bytes(4, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _delta_decode(packed: bytes) -> np.ndarray:
    byte_planes = pa.decompress(
        packed[4:], int.from_bytes(packed[:4], "little"), "zstd"
    )
    return np.cumsum(
        np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.copy().view("<i8")
    )


def _to_ordered_batches(block: pa.Table) -> list[pa.RecordBatch]:
    """Split a block into batches, sorted by text so that the order is deterministic across passes."""
    return list(split_batches(block.sort_by("text").combine_chunks().to_batches()))


def _hash_windows(block: pa.Table, window: int) -> tuple[list[WordIndex], np.ndarray]:
    word_indexes = [WordIndex(batch["text"]) for batch in _to_ordered_batches(block)]
    return word_indexes, np.concatenate(
        [words.hashes(words.windows(window), window) for words in word_indexes]
    )


def _build_sketch(block: pa.Table, layout: _Layout) -> pa.Table:
    """Encode a block's sketch as messages listing its nonzero counters and flagging those above one."""
    counters = np.sort(
        np.concatenate(list(layout.counters(_hash_windows(block, layout.window)[1])))
    )
    run_offsets = find_run_offsets(counters)
    block_id = block["block"][0].as_py()
    return layout.network.messages(
        layout.counter_keys,
        block_id,
        counters[run_offsets[:-1]],
        np.diff(run_offsets) > 1,
    )


def _estimate_repeated_windows(
    hashes: np.ndarray, responses: pa.Table, layout: _Layout
) -> np.ndarray:
    """Return the indices of a block's windows whose merged count is at least two in every sketch row."""
    sketch_rows = list(layout.counters(hashes))
    counters = np.sort(np.concatenate(sketch_rows))
    distinct_counters = counters[find_run_offsets(counters)[:-1]]
    repeated_counters = pa.array(
        distinct_counters[concat_bitmaps(responses.sort_by("node"), "repeated")]
    )
    candidates = np.arange(len(hashes))
    for row in sketch_rows:
        candidates = candidates[
            pc.is_in(row[candidates], repeated_counters).to_numpy(zero_copy_only=False)
        ]
    return candidates


def _compute_window_digests(
    word_indexes: list[WordIndex], window_ids: np.ndarray, window: int
) -> np.ndarray:
    """Compute a 128-bit BLAKE2 digest of the words in each given window. ``window_ids`` are block-wide indices."""
    digests, window_offset = bytearray(), 0
    for words in word_indexes:
        window_starts = words.windows(window)
        local_ids = (
            window_ids[
                (window_ids >= window_offset)
                & (window_ids < window_offset + len(window_starts))
            ]
            - window_offset
        )
        for phrase in words.phrases(window_starts[local_ids], window):
            digests += hashlib.blake2b(phrase, digest_size=16).digest()
        window_offset += len(window_starts)
    return np.frombuffer(digests, _DIGEST_DTYPE)


_DIGEST_CODEC = KeyCodec(
    np.ndarray.tobytes,
    lambda packed: np.frombuffer(packed, _DIGEST_DTYPE),
    lambda digests: np.lexsort((digests["low"], digests["high"])),
    lambda digests, num_ranges: ((digests["high"] >> 32) * num_ranges >> 32).astype(
        np.int64
    ),
)


def _build_candidate_messages(
    block: pa.Table, responses: pa.Table, layout: _Layout
) -> pa.Table:
    """Encode a block's distinct candidate digests as messages, with each digest's first window index in ``note``.

    Candidates repeated within the block are already confirmed duplicates. All their window indices
    go in the ``note`` of an extra message with no keys.
    """
    word_indexes, hashes = _hash_windows(block, layout.window)
    candidates = _estimate_repeated_windows(hashes, responses, layout)
    digests = _compute_window_digests(word_indexes, candidates, layout.window)
    order = _DIGEST_CODEC.order(digests)
    block_id = block["block"][0].as_py()
    run_offsets = find_run_offsets(digests[order])
    first_indices = order[run_offsets[:-1]]
    counts = np.diff(run_offsets)
    requests = layout.network.messages(
        _DIGEST_CODEC,
        block_id,
        digests[first_indices],
        counts > 1,
        candidates[first_indices].astype("<i4"),
    )
    payload = _delta_encode(np.sort(candidates[order[np.repeat(counts > 1, counts)]]))
    local_duplicates = {
        "sender": block_id,
        "node": block_id,
        "count": 0,
        "note": payload,
        "keys": b"",
        "again": b"",
    }
    return pa.concat_tables(
        [requests, pa.Table.from_pylist([local_duplicates], requests.schema)]
    )


def _find_repeated_windows(responses: pa.Table) -> np.ndarray:
    """Extract a block's duplicate window indices from the digest responses. An index may appear twice."""
    digest_responses = responses.filter(pc.field("count") > 0)
    local_duplicates = responses.filter(pc.field("count") == 0)
    first_window_ids = np.frombuffer(
        b"".join(digest_responses["note"].to_pylist()), "<i4"
    )
    return np.concatenate(
        [
            first_window_ids[concat_bitmaps(digest_responses, "repeated")],
            *map(_delta_decode, local_duplicates["note"].to_pylist()),
        ]
    )


def _remove_windows_from_batch(
    batch: pa.RecordBatch, words: WordIndex, first: np.ndarray, window: int
) -> pa.RecordBatch:
    size = len(words.starts) + 1
    covered = (
        np.cumsum(
            np.bincount(first, minlength=size)
            - np.bincount(first + window, minlength=size)
        )[:-1]
        > 0
    )
    continues_span = np.zeros(size, bool)
    continues_span[1:-1] = covered[1:] & covered[:-1]
    continues_span[words.bounds] = False
    starts = np.flatnonzero(covered & ~continues_span[:-1])
    ends = np.flatnonzero(covered & ~continues_span[1:]) + 1
    text_indices = words.texts_of(starts)
    # Remove each span with its trailing whitespace, or with its leading whitespace if it ends the text.
    at_end = ends == words.bounds[text_indices + 1]
    at_start = starts == words.bounds[text_indices]
    prev_word_ends = np.where(
        at_start, words.text_bounds[text_indices], words.ends[starts - 1]
    )
    byte_starts = np.where(at_end, prev_word_ends, words.starts[starts])
    byte_ends = np.where(
        at_end,
        words.text_bounds[text_indices + 1],
        words.starts[np.minimum(ends, size - 2)],
    )
    retained_bytes = b"".join(
        words.data[a:b]
        for a, b in zip([0, *byte_ends.tolist()], [*byte_starts.tolist(), None])
    )
    span_offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
    text_offsets = (
        words.text_bounds - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[text_indices], ends - words.bounds[text_indices]],
        ["start", "end"],
    )
    return pa.record_batch(
        {
            "others": batch["others"],
            "kept": build_binary_column(retained_bytes, text_offsets),
            "n_words": words.counts,
            "n_removed": sum_segments(ends - starts, span_offsets),
            "removed_spans": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), spans
            ),
        }
    )


def _remove_windows_from_block(
    block: pa.Table, responses: pa.Table, window: int
) -> pa.Table:
    """Remove all words covered by a duplicate window from a block's texts."""
    duplicate_ids = _find_repeated_windows(responses)
    output_batches, window_offset = [], 0
    for batch in _to_ordered_batches(block):
        words = WordIndex(batch["text"])
        window_starts = words.windows(window)
        local_ids = (
            duplicate_ids[
                (duplicate_ids >= window_offset)
                & (duplicate_ids < window_offset + len(window_starts))
            ]
            - window_offset
        )
        output_batches.append(
            _remove_windows_from_batch(batch, words, window_starts[local_ids], window)
        )
        window_offset += len(window_starts)
    return pa.Table.from_batches(output_batches)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    block_bytes: int = 6 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on
    the original input, and all occurrences are removed, including those within a single document.
    Returns the input columns with the deduplicated text (remaining whitespace is preserved), plus
    ``n_words``, ``n_removed`` and ``removed_spans``, which holds half-open ``[start, end)`` ranges of
    word positions. These three columns replace any input columns with the same names.

    Each task uses about 30 times ``block_bytes`` of memory. The block size does not affect the result.

    Null texts stay null and have zero words; texts shorter than ``window`` words are unchanged. Every
    row is returned regardless of its id. Duplicate rows match each other, so their words are removed.
    A very long text is never split and enlarges its block accordingly. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    text_bytes = (
        docs.agg(F.sum(F.octet_length(text_or_empty(text_col)))).first()[0] or 1
    )
    layout = _Layout.sized_for(
        text_bytes, window, block_bytes, get_shuffle_partitions(docs.sparkSession)
    )
    passthrough_names = [
        name for name in docs.columns if name.lower() not in _REMOVAL_SCHEMA.names
    ]
    # Pass the other columns through under positional aliases; the text column's slot holds its null flag.
    passthrough_cols = (
        named(name).isNull() if name == text_col else named(name)
        for name in passthrough_names
    )
    blocks_df = docs.select(
        F.pmod(
            F.xxhash64(named(id_col), text_or_empty(text_col)), F.lit(layout.blocks)
        ).alias("block"),
        text_or_empty(text_col).alias("text"),
        F.struct(
            *(column.alias(f"c{i}") for i, column in enumerate(passthrough_cols))
        ).alias("others"),
    )

    def group_by_block():
        # Re-alias the columns for each pass. The plans stay equivalent, so Spark reuses a single shuffle.
        return blocks_df.toDF(*blocks_df.columns).groupBy("block")

    sketches_df = group_by_block().applyInArrow(
        lambda block: _build_sketch(block, layout), MESSAGE_DDL
    )
    sketch_responses = layout.network.verdicts(
        layout.counter_keys, sketches_df
    ).groupBy("sender")
    candidates_df = (
        group_by_block()
        .cogroup(sketch_responses)
        .applyInArrow(
            lambda block, responses: _build_candidate_messages(
                block, responses, layout
            ),
            MESSAGE_DDL,
        )
    )
    digest_responses = layout.network.verdicts(_DIGEST_CODEC, candidates_df).groupBy(
        "sender"
    )
    schema = StructType(
        [
            blocks_df.schema["others"],
            StructField("kept", BinaryType()),
            *_REMOVAL_SCHEMA,
        ]
    )
    deduplicated_df = (
        group_by_block()
        .cogroup(digest_responses)
        .applyInArrow(
            lambda block, responses: _remove_windows_from_block(
                block, responses, window
            ),
            schema,
        )
    )
    output_cols = {
        name: F.col(f"others.c{i}") for i, name in enumerate(passthrough_names)
    }
    output_cols[text_col] = F.when(~output_cols[text_col], F.col("kept").cast("string"))
    return deduplicated_df.select(
        *(column.alias(name) for name, column in output_cols.items()),
        *_REMOVAL_SCHEMA.names,
    )
