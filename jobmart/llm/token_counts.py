"""Token counting for a unigram tokenizer, using Viterbi segmentation memoized in a trie.

The best segmentation of a prefix does not depend on what follows it. Distinct pre-tokens are
therefore inserted into a trie whose nodes store the forward (Viterbi) score of their prefix, so a
new pre-token only needs scoring beyond its longest cached prefix.
"""

import math
import struct
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from jobmart.llm.batches import WordCache, WordIndex, split_batches, sum_segments
from jobmart.llm.columns import get_id_type, select_id_and_text
from jobmart.llm.storage import cache_per_worker
from jobmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_START = "▁"
# Subtracted from the lowest piece score to get the score of an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0

_CACHE_BYTES = 28 * 2**20


@dataclass(frozen=True)
class UnigramModel:
    """Log-probability per piece. An unknown character is one token, or one per byte with ``byte_fallback``."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load the pieces and their scores from a SentencePiece model file.

        BPE models store ranks instead of log-probabilities. These are converted to probabilities
        using Zipf's law, so the resulting token counts only approximate those of BPE.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in piece_ids
        }
        if all(score.is_integer() for score in scores.values()):
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            ranked_pieces = enumerate(sorted(scores, key=scores.get, reverse=True), 1)
            scores = {
                piece: -math.log(rank * harmonic_sum) for rank, piece in ranked_pieces
            }
        return cls(scores, any(map(model.is_byte, range(len(model)))))


class PrefixTrie:
    """Trie of pre-tokens. ``scores[n]`` and ``counts[n]`` hold the score and token count of node ``n``'s best segmentation."""

    def __init__(
        self, piece_scores: Mapping[str, float], byte_fallback: bool, max_nodes: int
    ):
        # Index every suffix of every piece so the backward search can stop as soon as no piece can match.
        self._endings = {
            piece[start:]: -math.inf
            for piece in piece_scores
            for start in range(len(piece))
        }
        self._endings.update(piece_scores)
        self._unknown = min(piece_scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._max_nodes = max_nodes
        self._clear()

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self.scores, self.counts = array("d", [0.0]), array("q", [0])

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token and return its terminal node. Only prefixes not yet in the trie are scored."""
        children = self._children
        suffix_scores = self._endings
        scores = self.scores
        counts = self.counts
        node, path = 0, [0]
        for end, character in enumerate(pre_token, 1):
            edge = node << 21 | ord(character)
            if (child := children.get(edge)) is None:
                if (score := suffix_scores.get(character, -math.inf)) > -math.inf:
                    best_score = scores[node] + score
                    count = counts[node] + 1
                else:
                    best_score = scores[node] + self._unknown
                    count = counts[node] + (
                        len(character.encode()) if self._byte_fallback else 1
                    )
                for start in range(end - 2, -1, -1):
                    if (score := suffix_scores.get(pre_token[start:end])) is None:
                        break
                    score += scores[prefix_node := path[start]]
                    if (
                        score > best_score
                        or score == best_score
                        and counts[prefix_node] < count
                    ):
                        best_score, count = score, counts[prefix_node] + 1
                child = children[edge] = len(scores)
                scores.append(best_score)
                counts.append(count)
            path.append(node := child)
        return node

    def terminal(self, pre_token: str) -> tuple[int, float]:
        """Return a pre-token's token count and log-probability, first clearing the trie if it exceeds ``max_nodes``."""
        if len(self.scores) > self._max_nodes:
            self._clear()
        node = self.insert(pre_token)
        return self.counts[node], self.scores[node]


def _build_terminal_table(
    piece_scores: Mapping[str, float], byte_fallback: bool, max_nodes: int
):
    """Return a trie-backed cache of (token count, score) per word, and that pair for a standalone word-start marker."""
    trie = PrefixTrie(piece_scores, byte_fallback, max_nodes)

    def score_words(words: list[bytes]) -> list[bytes]:
        return [
            struct.pack(
                "<qd", *trie.terminal(WORD_START + word.decode(errors="replace"))
            )
            for word in words
        ]

    return WordCache(score_words, _CACHE_BYTES), trie.terminal(WORD_START)


def count_tokens(
    docs: DataFrame,
    model: UnigramModel,
    max_nodes: int = 800_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_pre_tokens``, ``n_tokens`` and the ``log_probability`` of its best segmentation.

    As in SentencePiece, text is split on every space and each part is prefixed with the word-start
    marker. Ties between equally likely segmentations go to the one with the fewest tokens. No shuffle
    is needed. ``max_nodes`` limits the trie each worker caches between batches and does not affect the result.

    Null or empty texts have zero tokens. Rows are processed independently: duplicate rows and null ids
    are preserved, and empty input gives empty output. Other columns are ignored.
    """
    get_terminal_table = cache_per_worker(
        docs.sparkSession,
        _build_terminal_table,
        dict(model.scores),
        model.byte_fallback,
        max_nodes,
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_cache, (marker_count, marker_score) = get_terminal_table()
        for batch in split_batches(batches, limit=_CACHE_BYTES // 8):
            words = WordIndex(
                pc.replace_substring(batch["text"], WORD_START, " "), separators=b" "
            )
            word_stats = np.frombuffer(
                word_cache.apply(words)[0], [("count", "<i8"), ("score", "<f8")]
            )
            text_lengths = np.diff(words.text_bounds)
            n_pre_tokens = (
                text_lengths
                - sum_segments(words.ends - words.starts, words.bounds)
                + (text_lengths > 0)
            )
            n_standalone_markers = n_pre_tokens - words.counts
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_pre_tokens": n_pre_tokens,
                    "n_tokens": sum_segments(word_stats["count"], words.bounds)
                    + n_standalone_markers * marker_count,
                    "log_probability": sum_segments(word_stats["score"], words.bounds)
                    + n_standalone_markers * marker_score,
                }
            )

    schema = f"id {get_id_type(docs, id_col)}, n_pre_tokens long, n_tokens long, log_probability double"
    return (
        select_id_and_text(docs, id_col, text_col)
        .mapInArrow(count_batches, schema)
        .withColumnRenamed("id", id_col)
    )
