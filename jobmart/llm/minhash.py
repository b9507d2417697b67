"""MinHash signatures and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Signatures are compared one batch of
hashes at a time, and a pair is pruned as soon as its posterior probability of meeting the threshold
is negligible. The remaining pairs are verified on their full shingle sets: first on the hashes,
which is fast, and then on the raw words, because hash collisions can be crafted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from jobmart.llm.batches import WordIndex, concat_ranges, find_run_offsets, splitmix64
from jobmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_SHINGLES_PER_STEP = 512
# Signatures store one byte per minimum hash, so two different minima collide with this probability.
_CHANCE_MATCH_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent`` %. The number of bands, each with ``band_rows`` hashes, is chosen so that the false
    negative rate at the threshold is at most ``miss_probability``. The Bayesian test uses the same value as
    its pruning cutoff.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    band_rows: int = 6
    batch: int = 32

    def __post_init__(self):
        sizes = (self.shingle_words, self.band_rows, self.batch)
        if (
            min(sizes) < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(f"Out of range: {self}")

    @cached_property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_probability) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )

    @cached_property
    def size(self) -> int:
        """Number of hashes in a signature: enough for all bands, rounded up to a multiple of the batch size."""
        return self.batch * math.ceil(self.bands * self.band_rows / self.batch)

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum cumulative match count after each batch for P(similarity >= threshold) to be non-negligible.

        Uses a uniform prior on the similarity and sums the posterior over a fine grid.
        """
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) * _CHANCE_MATCH_PROBABILITY
        meets_threshold = similarity + 0.5 / 2000 >= self.percent / 100
        min_matches = []
        for num_compared in range(self.batch, self.size + 1, self.batch):
            match_counts = np.arange(num_compared + 1)[:, None]
            log_likelihood = match_counts * np.log(match_prob) + (
                num_compared - match_counts
            ) * np.log1p(-match_prob)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            tail_prob = posterior[:, meets_threshold].sum(axis=1) / posterior.sum(
                axis=1
            )
            min_matches.append(
                min(
                    int(np.count_nonzero(tail_prob < self.miss_probability)),
                    num_compared,
                )
            )
        return min_matches

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            splitmix64(np.arange(1, self.size + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )

    def shingle_sets(self, texts) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text.

        A text that has words, but fewer than ``shingle_words``, produces a single shingle.
        """
        word_index = WordIndex(texts, lower=True)
        shingle_lengths = np.minimum(word_index.counts, self.shingle_words)
        shingle_counts = np.where(
            shingle_lengths > 0, word_index.counts - shingle_lengths + 1, 0
        )
        hashes = word_index.hashes(
            concat_ranges(word_index.bounds[:-1], shingle_counts),
            np.repeat(shingle_lengths, shingle_counts),
        )
        for text_hashes in np.split(hashes, np.cumsum(shingle_counts)[:-1]):
            text_hashes.sort()
            yield text_hashes[find_run_offsets(text_hashes)[:-1]]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature, keeping one byte of the minimum for each of ``size`` hash functions."""
        min_hashes = np.full(self.size, 2**32 - 1, np.uint32)
        values = shingles.astype(np.uint32) | 1
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            products = (
                values[start : start + _SHINGLES_PER_STEP, None] * self._multipliers
            )
            np.minimum(min_hashes, products.min(axis=0), out=min_hashes)
        return (min_hashes * 0x9E3779B1 >> 24).astype(np.uint8).tobytes()

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices into ``left`` of the signature pairs that pass every batch of the Bayesian test."""
        candidate_indices = np.arange(len(left))
        match_counts = np.zeros(len(left), np.int16)
        for batch_index, min_matches in enumerate(self.least_matches):
            batch = np.ascontiguousarray(
                signatures[:, batch_index * self.batch : (batch_index + 1) * self.batch]
            )
            is_equal = batch.take(left[candidate_indices], axis=0) == batch.take(
                right[candidate_indices], axis=0
            )
            match_counts += is_equal.view(np.uint8).sum(axis=1, dtype=np.int16)
            keep_mask = match_counts >= min_matches
            candidate_indices = candidate_indices[keep_mask]
            match_counts = match_counts[keep_mask]
        return candidate_indices

    def first_shared_band(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first matching LSH band for each signature pair."""
        band_hashes = signatures[:, : self.bands * self.band_rows]
        return (
            (band_hashes[left] == band_hashes[right])
            .reshape(-1, self.bands, self.band_rows)
            .all(axis=2)
            .argmax(axis=1)
        )

    def linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two full sets of shingle hashes meet the Jaccard threshold."""
        intersection_size = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def shingles_of(self, words: list[bytes]) -> set[tuple[bytes, ...]]:
        """Return the set of unhashed shingles for a list of words."""
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ),
                strict=False,
            )
        )

    def confirmed(self, left: set, right: set) -> bool:
        """Return whether two sets of unhashed shingles meet the Jaccard threshold."""
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )
