"""Vectorised helpers for Arrow batches of texts, used inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from jobmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WHITESPACE_BYTES = b" \t\n\v\f\r"

_CHUNK_BYTES = 2**20
_SHORT_WORD_BYTES = 24
_LANE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, concatenated."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Where the runs of equal values begin, followed by the end of the last."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of values; 0 for an empty run."""
    filled = bounds[:-1] < bounds[1:]
    result = np.zeros(len(filled), np.float64 if values.dtype.kind == "f" else np.int64)
    result[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=result.dtype)
    return result


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh less than ``limit`` plus their last item."""
    bounds = find_run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def split_batches(
    batches: Iterable, column: str = "text", limit: int = _CHUNK_BYTES
) -> Iterator:
    """Batches cut between rows into pieces of about ``limit`` bytes, which bounds a task's arrays."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        for rows in slice_by_weight(sizes + 1, limit):
            yield batch.slice(rows.start, rows.stop - rows.start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches sorted by an integer ``key``, regrouped so that no key spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        last_run = find_run_offsets(batch[key].to_numpy())[-2]
        if last_run or held and held[-1][key][0] != batch[key][0]:
            yield pa.Table.from_batches(
                [*held, batch.slice(0, last_run)]
            ).combine_chunks()
            held = []
        held.append(batch.slice(last_run))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def flatten_binary_column(values) -> tuple[memoryview, np.ndarray]:
    """The bytes of a string or binary column end to end, and the bounds of each value; null is empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return memoryview(b""), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return memoryview(data or b"").cast("B")[bounds[0] : bounds[-1]], bounds - bounds[0]


def build_binary_column(data, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def gather_bytes(
    table: pa.Array, codes: np.ndarray, bounds: np.ndarray
) -> tuple[memoryview, np.ndarray]:
    """The entries of ``table`` that ``codes`` name end to end, and the byte bounds of each run of codes."""
    data, entry_bounds = flatten_binary_column(table.take(codes))
    return data, entry_bounds[bounds]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one mix of 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class WordIndex:
    """The words of a column of texts, numbered through all texts in order.

    ``starts`` and ``ends`` are each word's byte positions in ``data``. Text ``i`` has the words
    ``bounds[i]`` to ``bounds[i + 1]`` and the bytes ``text_bounds[i]`` to ``text_bounds[i + 1]``.
    ``lower`` lower-cases A to Z. Separators are ASCII, so no character is ever cut.
    """

    def __init__(
        self, texts, separators: bytes = WHITESPACE_BYTES, lower: bool = False
    ):
        data, self.text_bounds = flatten_binary_column(texts)
        self.data = bytes(data).lower() if lower else bytes(data)
        self._separators = separators
        inside = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.text_bounds] = False
        self.starts = np.flatnonzero(inside & ~joined[:-1])
        self.ends = np.flatnonzero(inside & ~joined[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def column(self) -> pa.Array:
        """All words as one Arrow column."""
        return build_binary_column(
            self.data.translate(None, self._separators),
            lengths_to_offsets(self.ends - self.starts),
        )

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Short words are mixed in eight bytes at a time, all at once."""
        lanes = np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _HASH_BASE
        unfinished = slice(None)
        for done in range(0, _SHORT_WORD_BYTES, 8):
            lane = lanes[self.starts[unfinished] + done] & _LANE_MASKS.take(
                lengths[unfinished] - done, mode="clip"
            )
            hashes[unfinished] = splitmix64(hashes[unfinished] ^ lane)
            unfinished = np.flatnonzero(lengths > done + 8)
        for word in unfinished.tolist():
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes

    @cached_property
    def _hash_sums(self) -> tuple[np.ndarray, np.ndarray]:
        running = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(
            self.word_hashes * _compute_powers(_HASH_BASE, len(self.starts)),
            out=running[1:],
        )
        return running, _compute_powers(_INVERSE_HASH_BASE, len(self.starts))

    def hashes(self, first: np.ndarray, length) -> np.ndarray:
        """64-bit hashes of the runs of ``length`` words that begin at the words ``first``."""
        running, rescale = self._hash_sums
        return splitmix64((running[first + length] - running[first]) * rescale[first])

    def windows(self, length: int) -> np.ndarray:
        """The first word of every run of ``length`` words that lies within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def texts_of(self, words: np.ndarray) -> np.ndarray:
        """The text that each of these words belongs to."""
        return np.searchsorted(self.bounds, words, "right") - 1

    def phrases(self, first: np.ndarray, length) -> Iterator[bytes]:
        """The runs of ``length`` words that begin at the words ``first``, joined by single spaces."""
        letters, ends = flatten_binary_column(self.column())
        spaced = np.insert(
            np.frombuffer(letters, np.uint8), ends[1:], ord(" ")
        ).tobytes()
        bounds = ends + np.arange(len(ends))
        return map(
            spaced.__getitem__,
            map(slice, bounds[first].tolist(), (bounds[first + length] - 1).tolist()),
        )


class WordCache:
    """Applies a costly function from words to bytes once per distinct word, remembering a fixed amount.

    Known words are looked up by one Arrow call per piece, whose cost grows with their number, so
    pieces should be of about an eighth of the capacity. A worker then needs some ten times the capacity.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable[bytes]], capacity_bytes: int
    ):
        self._compute = compute
        self._capacity_bytes = capacity_bytes
        self._words = self._results = pa.array([], pa.large_binary())

    def apply(self, words: WordIndex) -> tuple[memoryview, np.ndarray]:
        """The function's bytes for all words end to end, and the byte bounds of each text."""
        if self._words.nbytes + self._results.nbytes > self._capacity_bytes:
            # Words are in order of first sight, so the frequent ones are among the first.
            self._words, self._results = (
                known[: len(known) * 3 // 4] for known in (self._words, self._results)
            )
        known = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, words.column().cast(pa.large_binary())]
        ).dictionary_encode()
        new = encoded.dictionary[known:].to_numpy(zero_copy_only=False).tolist()
        self._results = pa.concat_arrays(
            [self._results, pa.array(list(self._compute(new)), pa.large_binary())]
        )
        self._words = encoded.dictionary
        pa.default_memory_pool().release_unused()
        return gather_bytes(
            self._results, encoded.indices.to_numpy()[known:], words.bounds
        )
