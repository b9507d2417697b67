"""Streaming byte-pair encoding (BPE) and decoding, implemented as transducers.

The merge list bounds how far back new input can change the tokenization. The encoder computes this
lookahead and emits every token before it, so its state has constant size regardless of word length.
The decoder buffers at most the bytes of one incomplete character.

Token ids are stored in ``binary`` columns, packed as little-endian uint32.
"""

import codecs
import json
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from jobmart.llm.batches import (
    WordCache,
    WordIndex,
    build_binary_column,
    lengths_to_offsets,
    gather_bytes,
    flatten_binary_column,
    split_batches,
)
from jobmart.llm.columns import get_id_type, select_id_and_text, named
from jobmart.llm.storage import cache_per_worker
from jobmart.llm.tokenizer_spec import (
    byte_alphabet,
    encodes_word_by_word,
    build_latin_word_matcher,
    get_pipeline_steps,
)
from jobmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_NO_MERGE = sys.maxsize
_CACHE_BYTES = 28 * 2**20
_DECODED_BYTES_PER_STEP = 2**16


def _require_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizers = get_pipeline_steps(spec, "pre_tokenizer")
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if any(token[flag] for token in spec["added_tokens"] for flag in unsupported_flags):
        raise ValueError("Added tokens must match literally")


def compute_required_lookahead(merges: Sequence[tuple[int, int, int]]) -> int:
    """Return the number of symbols that must follow a token before further input cannot change it.

    ``merges`` holds ``(left, right, merged)`` tuples in rank order. New input first affects the
    preceding token through a merge. The change propagates one token further left only through a later
    merge whose right operand starts with the affected token, and so on. The lookahead is the length of
    the longest such chain, in symbols.

    Raises ``ValueError`` if a token is produced twice or after it is used, since the chain could then
    be unbounded.
    """
    token_lengths = {}
    left_child = {}
    chain_lengths = {}
    used_tokens = set()
    for left, right, merged in merges:
        used_tokens.update((left, right))
        if merged in used_tokens or merged in token_lengths:
            raise ValueError(
                "Every token must be made by one merge, before any merge uses it"
            )
        longest_chain, token = 0, right
        while token is not None:
            longest_chain = max(longest_chain, chain_lengths.get(token, 0))
            token = left_child.get(token)
        chain_lengths[left] = max(
            chain_lengths.get(left, 0), longest_chain + token_lengths.get(left, 1)
        )
        token_lengths[merged], left_child[merged] = (
            token_lengths.get(left, 1) + token_lengths.get(right, 1),
            left,
        )
    return max(chain_lengths.values(), default=0)


class MergeTransducer:
    """Merges the symbols of one pre-token into tokens, buffering fewer than ``window`` symbols."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.lookahead = compute_required_lookahead(merges)
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = [merged for _, _, merged in merges]
        self._lengths: dict[int, int] = {}
        for left, right, merged in merges:
            self._lengths[merged] = self._lengths.get(left, 1) + self._lengths.get(
                right, 1
            )
        self.window = 2 * self.lookahead + max(self._lengths.values(), default=1)
        self.pending: list[int] = []

    def _merge(self, tokens: list[int]) -> list[int]:
        get_rank = self._ranks.get
        ranks = list(map(get_rank, pairwise(tokens), repeat(_NO_MERGE)))
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            tokens[index] = merged = self._merged[min_rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((merged, tokens[index + 1]), _NO_MERGE)
        return tokens

    def feed(self, symbols: Iterable[int]) -> Iterator[int]:
        """Consume symbols and yield the tokens that further input can no longer change."""
        for symbol in symbols:
            self.pending.append(symbol)
            if len(self.pending) == self.window:
                consumed = 0
                for token in self._merge(self.pending.copy()):
                    if (
                        consumed + self._lengths.get(token, 1)
                        > self.window - self.lookahead
                    ):
                        break
                    consumed += self._lengths.get(token, 1)
                    yield token
                del self.pending[:consumed]

    def finish(self, symbols: list[int]) -> list[int]:
        """Append the pre-token's final symbols (at most ``window``), flush the buffer and return the remaining tokens."""
        if self.pending:
            symbols, self.pending = self.pending + symbols, []
        return self._merge(symbols)


class Encoder:
    """Encodes text with a byte-level BPE tokenizer defined in the ``tokenizers`` JSON format.

    The ``tokenizers`` library is used only to normalize and pre-tokenize text other than plain Latin
    words, so that Unicode handling matches the tables the vocabulary was trained with. All merges are
    applied by the transducer.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _require_byte_level_bpe(spec)
        model = spec["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.transducer = MergeTransducer(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merge_pairs]
        )
        self._inner = [vocabulary[symbol] for symbol in byte_alphabet()].__getitem__
        self._last = [vocabulary[symbol + suffix] for symbol in byte_alphabet()]
        self._byte_of = {
            symbol: byte for byte, symbol in enumerate(byte_alphabet())
        }.__getitem__
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._cut_at_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        preprocessor_spec = spec | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_spec))
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer
        self._cache = (
            WordCache(self._encode_each, _CACHE_BYTES)
            if encodes_word_by_word(spec)
            else None
        )
        self._latin_word = build_latin_word_matcher(spec)

    def _pre_tokens(self, text: str) -> Iterable[bytes]:
        if match := self._latin_word(text):
            return map(
                str.encode,
                (match[1].lower(), match[2]) if match[2] else (match[1].lower(),),
            )
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return (
            bytes(map(self._byte_of, symbols))
            for symbols, _ in self._splitter.pre_tokenize_str(normalized)
        )

    def stream(self, text: str) -> Iterator[int]:
        """Yield each token id of ``text`` as soon as it is final."""
        transducer = self.transducer
        for index, segment in enumerate(self._cut_at_added(text)):
            if index % 2:
                yield self._added[segment]
                continue
            for pre_token in self._pre_tokens(segment) if segment else ():
                if len(pre_token) > transducer.window:
                    yield from transducer.feed(
                        map(self._inner, memoryview(pre_token)[:-1])
                    )
                    pre_token = pre_token[-1:]
                yield from transducer.finish(
                    [*map(self._inner, pre_token[:-1]), self._last[pre_token[-1]]]
                )

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        return [
            array("I", self.stream(text.decode(errors="replace"))).tobytes()
            for text in texts
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if self._cache:
            return build_binary_column(*self._cache.apply(WordIndex(texts)))
        return pa.array(
            self._encode_each(texts.cast(pa.large_binary()).to_pylist()), pa.binary()
        )


class Decoder:
    """Maps token ids to bytes and decodes them with an incremental UTF-8 decoder.

    By default the output matches the tokenizer's own decoder; if it has none, the raw tokens are joined
    with spaces. ``readable`` always restores the original bytes and adds a space at each word end.
    Invalid UTF-8 is replaced with U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, tokenizer_json: str, readable: bool = False):
        spec = json.loads(tokenizer_json)
        decoder_type = (spec.get("decoder") or {}).get("type")
        if decoder_type not in (None, "ByteLevel") and not readable:
            raise ValueError(
                f"The decoder {decoder_type} is not supported; decode with readable=True"
            )
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_alphabet())}
        suffix = spec["model"].get("end_of_word_suffix") if readable else None
        self._spelled_out = decoder_type is None and not readable

        def token_to_bytes(token: str) -> bytes:
            if self._spelled_out:
                return b" " + token.encode()
            if suffix and token.endswith(suffix):
                return token_to_bytes(token.removesuffix(suffix)) + b" "
            return (
                bytes(map(symbol_to_byte.get, token))
                if symbol_to_byte.keys() >= set(token)
                else token.encode()
            )

        lookup_table = [
            token_to_bytes(id_to_token[token_id]) if token_id in id_to_token else b""
            for token_id in range(max(id_to_token) + 2)
        ]
        self._table = pa.array(lookup_table, pa.large_binary())

    def _bytes(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[memoryview, np.ndarray]:
        return gather_bytes(self._table, np.minimum(ids, len(self._table) - 1), offsets)

    def _text(self, chunks: Iterable[memoryview]) -> Iterator[str]:
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        skip_bytes = int(self._spelled_out)
        for chunk in filter(len, chunks):
            yield utf8_decoder.decode(chunk[skip_bytes:])
            skip_bytes = 0
        yield utf8_decoder.decode(b"", final=True)

    def stream(self, id_chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode one document from chunks of token ids, emitting each character once it is complete."""
        return self._text(
            self._bytes(np.asarray(ids, np.uint32), lengths_to_offsets([len(ids)]))[0]
            for ids in id_chunks
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Return the decoded text for each sequence of packed token ids."""
        ids, offsets = flatten_binary_column(packed_ids)
        if np.any(offsets % 4):
            raise ValueError("Packed token ids must be four bytes each")
        data, offsets = self._bytes(np.frombuffer(ids, "<u4"), offsets // 4)
        chunk_size = _DECODED_BYTES_PER_STEP
        texts = (
            "".join(
                self._text(
                    data[pos : min(pos + chunk_size, end)]
                    for pos in range(start, end, chunk_size)
                )
            )
            for start, end in pairwise(offsets.tolist())
        )
        return pa.array(list(texts), pa.string())


def _read_tokenizer_json(tokenizer_path: str) -> str:
    return Path(tokenizer_path).read_text("utf-8")


def _encode_rows(
    docs: DataFrame,
    tokenizer_path: str,
    get_decoder: Callable[[], Decoder] | None,
    id_col: str,
    text_col: str,
) -> DataFrame:
    get_encoder = cache_per_worker(
        docs.sparkSession, Encoder, _read_tokenizer_json(tokenizer_path)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=_CACHE_BYTES // 8):
            ids = get_encoder().encode(batch["text"])
            columns = {
                "id": batch["id"],
                "n_tokens": np.diff(flatten_binary_column(ids)[1]) // 4,
                "token_ids": ids,
            }
            yield pa.record_batch(
                columns
                | ({"decoded": get_decoder().decode(ids)} if get_decoder else {})
            )

    schema = f"id {get_id_type(docs, id_col)}, n_tokens long, token_ids binary" + (
        ", decoded string" if get_decoder else ""
    )
    return (
        select_id_and_text(docs, id_col, text_col)
        .mapInArrow(encode_batches, schema)
        .withColumnRenamed("id", id_col)
    )


def encode(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize each row and return its id, ``n_tokens`` and packed ``token_ids``.

    No shuffle, truncation or padding is applied. Null or empty text produces no tokens. Rows are
    processed independently: duplicate rows and null ids are preserved, and empty input returns an
    empty DataFrame. Other columns are ignored.
    """
    return _encode_rows(docs, tokenizer_path, None, id_col, text_col)


def encode_and_decode(
    docs: DataFrame,
    tokenizer_path: str,
    readable: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run ``encode`` and add the round-trip text as ``decoded`` in the same pass (empty if there are no tokens)."""
    get_decoder = cache_per_worker(
        docs.sparkSession, Decoder, _read_tokenizer_json(tokenizer_path), readable
    )
    return _encode_rows(docs, tokenizer_path, get_decoder, id_col, text_col)


def decode(
    encoded_df: DataFrame,
    tokenizer_path: str,
    readable: bool = False,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Return each row's id and the ``decoded`` text of its packed token ids. Null token ids decode to an empty string."""
    get_decoder = cache_per_worker(
        encoded_df.sparkSession, Decoder, _read_tokenizer_json(tokenizer_path), readable
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            yield pa.record_batch(
                {"id": batch["id"], "decoded": get_decoder().decode(batch["ids"])}
            )

    token_ids_df = encoded_df.select(
        named(id_col).alias("id"), named(ids_col).alias("ids")
    )
    schema = f"id {get_id_type(encoded_df, id_col)}, decoded string"
    return token_ids_df.mapInArrow(decode_batches, schema).withColumnRenamed(
        "id", id_col
    )
