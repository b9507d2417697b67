"""Language-independent text features for the quality classifier."""

import string

import numpy as np

from jobmart.llm.batches import WordIndex, find_run_offsets, sum_segments
from jobmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_BYTE_CLASSES = {
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".,;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&<>=+~^@_\\{}[]",
    "bar": b"|",
    "line_break": b"\n",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)

FEATURES = (
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
    *(f"{name}_share" for name in _BYTE_CLASSES),
)


def _count_hashes_per_text(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count of each distinct (text, hash) pair and each text's offsets into those counts."""
    shift = 64 - num_texts.bit_length()
    keys = np.sort(text_indices.astype(np.uint64) << shift | hashes >> 64 - shift)
    run_offsets = find_run_offsets(keys)
    return np.diff(run_offsets), np.searchsorted(
        keys[run_offsets[:-1]] >> shift, np.arange(num_texts + 1, dtype=np.uint64)
    )


def measure(texts) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text in an Arrow column. Word features are zero for texts with no words."""
    words, num_texts = WordIndex(texts), len(texts)
    n_words = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    text_indices = np.repeat(np.arange(num_texts), words.counts)
    word_hashes = words.word_hashes

    word_frequencies, vocab_offsets = _count_hashes_per_text(
        word_hashes, text_indices, num_texts
    )
    max_frequencies = np.zeros(num_texts, np.int64)
    np.maximum.at(
        max_frequencies,
        np.repeat(np.arange(num_texts), np.diff(vocab_offsets)),
        word_frequencies,
    )
    adjacent_repeat_text_indices = text_indices[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ]
    trigram_starts = words.windows(3)
    trigram_counts, trigram_offsets = _count_hashes_per_text(
        words.hashes(trigram_starts, 3), text_indices[trigram_starts], num_texts
    )

    byte_classes = np.frombuffer(words.data.translate(_CLASS_OF_BYTE), np.uint8)
    classified_positions = np.flatnonzero(byte_classes)
    classified_text_indices = np.repeat(
        np.arange(num_texts),
        np.diff(np.searchsorted(classified_positions, words.text_bounds)),
    )
    num_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        classified_text_indices * num_classes + byte_classes[classified_positions],
        minlength=num_texts * num_classes,
    ).reshape(num_texts, num_classes)

    newline_positions = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    line_offsets = np.union1d(
        np.searchsorted(words.starts, newline_positions), words.bounds
    )
    line_starts = line_offsets[:-1]
    line_counts, line_count_offsets = _count_hashes_per_text(
        words.hashes(line_starts, np.diff(line_offsets)),
        text_indices[line_starts],
        num_texts,
    )

    return np.column_stack(
        [
            np.log1p(words.counts),
            sum_segments(word_lengths, words.bounds) / n_words,
            sum_segments(word_lengths <= 3, words.bounds) / n_words,
            sum_segments(word_lengths > 20, words.bounds) / n_words,
            np.diff(vocab_offsets) / n_words,
            max_frequencies / n_words,
            np.bincount(adjacent_repeat_text_indices, minlength=num_texts) / n_words,
            sum_segments(trigram_counts - 1, trigram_offsets) / n_words,
            sum_segments(line_counts - 1, line_count_offsets)
            / np.maximum(sum_segments(line_counts, line_count_offsets), 1),
            class_counts[:, 1:] / np.maximum(np.diff(words.text_bounds), 1)[:, None],
        ]
    )
