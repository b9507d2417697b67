"""Encoders that convert term sets to embeddings.

An encoder is any callable that takes a DataFrame of distinct, sorted ``terms`` and adds
``known_terms`` (the number of in-vocabulary terms) and ``embedding`` (null if there are none).
"""

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.text import to_term_set
from jobmart.runtime import (
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
    splittable,
)

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

Encoder = Callable[[DataFrame], DataFrame]

# Size limit for the broadcast model. A single ONNX file cannot exceed this anyway.
_MAX_MODEL_BYTES = 2**31 - 1
_WINDOW_BATCH_SIZE = 32
# Encoders without a fingerprint, keyed by id(). Holding a reference prevents the id from being reused.
_anonymous_encoders: dict[int, tuple[Encoder, str]] = {}


def get_encoder_id(encoder: Encoder) -> str:
    """Return the storage key for an encoder's embeddings: its ``fingerprint()``, which changes with its weights.

    A plain function cannot be identified across runs, so it gets a new ID in each run.
    """
    if hasattr(encoder, "fingerprint"):
        return encoder.fingerprint()
    if id(encoder) not in _anonymous_encoders:
        log.warning(
            "Give %r an encoder_id, or later runs cannot reuse its stored vectors",
            encoder,
        )
        _anonymous_encoders[id(encoder)] = encoder, f"unnamed-{uuid.uuid4().hex}"
    return _anonymous_encoders[id(encoder)][1]


@dataclass(frozen=True)
class MeanOfTerms:
    """Encodes a term set as the mean of its term vectors, from a lookup table of ``term`` and ``embedding``.

    A table of up to ``broadcast_bytes`` is broadcast, so sets are encoded without a shuffle. A larger
    table is joined to the exploded terms. Both strategies produce bit-identical results.
    """

    term_vectors: DataFrame
    broadcast_bytes: int = 2**26

    def fingerprint(self) -> str:
        """Return an identifier derived from the contents of the term vector table."""
        row_count, digest = self.term_vectors.selectExpr(
            "count(*)", "bit_xor(xxhash64(term, embedding))"
        ).first()
        return f"mean-{row_count}-{(digest or 0) % 2**64:016x}"

    @cached_property
    def in_place(self) -> Callable[[str], Column] | None:
        """A function mapping term sets to ``known_terms`` and ``embedding``, or None if the table cannot be broadcast."""
        vectors_df = self.term_vectors.select("term", "embedding").dropna()
        (size_bytes,) = vectors_df.selectExpr(
            "sum(8L * size(embedding) + octet_length(term) + 8)"
        ).first()
        if not size_bytes or size_bytes > self.broadcast_bytes:
            return None
        table = vectors_df.toArrow().combine_chunks()
        if len(table["term"].unique()) < len(table):
            return None
        broadcast_table = vectors_df.sparkSession.sparkContext.broadcast(table)

        def encode(term_sets: pa.Array) -> pa.Array:
            term_indices = pc.index_in(
                term_sets.flatten(), broadcast_table.value["term"]
            )
            row_indices = np.repeat(
                np.arange(len(term_sets)), pc.list_value_length(term_sets).fill_null(0)
            )
            counts = np.bincount(
                row_indices[np.asarray(term_indices.is_valid())],
                minlength=len(term_sets),
            ).astype(np.int32)
            known_vectors = (
                broadcast_table.value["embedding"]
                .chunk(0)
                .take(term_indices.drop_null())
            )
            means = _mean_vectors(
                pa.ListArray.from_arrays(
                    np.append(0, counts.cumsum()).astype(np.int32), known_vectors
                )
            )
            return pa.StructArray.from_arrays(
                [pa.array(counts), means], ["known_terms", "embedding"]
            )

        encode_udf = F.arrow_udf(encode, "known_terms int, embedding array<double>")
        return lambda terms_col: encode_udf(F.sort_array(terms_col))

    def __call__(self, term_sets: DataFrame) -> DataFrame:
        if self.in_place:
            # The generator blocks predicate pushdown, which would otherwise evaluate the UDF twice.
            return term_sets.select(
                "terms", F.inline_outer(F.array(self.in_place("terms")))
            )
        # Sum vectors in term order so that floating-point results are deterministic across runs.
        known_vectors_expr = "sort_array(collect_list(IF(embedding IS NULL, NULL, struct(term, embedding)))).embedding"
        mean_udf = F.arrow_udf(_mean_vectors, "array<double>")
        return (
            term_sets.select("terms", F.explode_outer("terms").alias("term"))
            .join(self.term_vectors, "term", "left")
            .groupBy("terms")
            .agg(F.expr(f"{known_vectors_expr} AS known"))
            .select(
                "terms",
                F.array_size("known").alias("known_terms"),
                mean_udf("known").alias("embedding"),
            )
        )


def _mean_vectors(groups: pa.Array) -> pa.Array:
    """Return the element-wise mean of each list of equal-length vectors, or null for an empty list."""
    counts = np.asarray(pc.list_value_length(groups))
    vectors = groups.flatten()
    if not len(vectors):
        return pa.nulls(len(groups), pa.list_(pa.float64()))
    matrix = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    non_empty = counts > 0
    means = (
        np.add.reduceat(matrix, (np.cumsum(counts) - counts)[non_empty])
        / counts[non_empty, None]
    )
    offsets = np.append(0, np.cumsum(non_empty) * matrix.shape[1]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, means.ravel(), mask=pa.array(~non_empty))


class _OnnxModel:
    """An ONNX inference session and tokenizer for a text model."""

    def __init__(self, network: bytes, tokenizer_json: bytes, max_tokens: int):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(
            network, options, ["CPUExecutionProvider"]
        )
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.enable_truncation(max_tokens)

    def encode(self, texts: list[str]) -> list[np.ndarray | None]:
        """Return the mean-pooled token embeddings of each text. Long texts are split into windows."""
        windows = [
            (text_index, window.ids)
            for text_index, encoding in enumerate(self.tokenizer.encode_batch(texts))
            for window in (encoding, *encoding.overflowing)
            if texts[text_index] and window.ids
        ]
        sums = [0.0] * len(texts)
        counts = [0] * len(texts)
        for batch in batched(
            sorted(windows, key=lambda window: len(window[1])), _WINDOW_BATCH_SIZE
        ):
            for (text_index, ids), hidden_states in zip(
                batch, self._run([ids for _, ids in batch]), strict=True
            ):
                sums[text_index] = sums[text_index] + hidden_states[: len(ids)].sum(
                    axis=0, dtype=np.float64
                )
                counts[text_index] += len(ids)
        return [
            total / count if count else None
            for total, count in zip(sums, counts, strict=True)
        ]

    def _run(self, windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        mask = np.arange(lengths.max()) < lengths[:, None]
        input_ids = np.zeros(mask.shape, np.int64)
        input_ids[mask] = np.concatenate(windows)
        available_inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        return self.session.run(
            None,
            {arg.name: available_inputs[arg.name] for arg in self.session.get_inputs()},
        )[0]


class LanguageModelEncoder:
    """Encodes a term set, formatted as ``a, b, c``, with a pretrained model such as Korean BERT.

    ``model_dir`` must contain ``tokenizer.json`` and ``model.onnx``, whose first output has one vector per
    token. Executors need the ``onnxruntime`` and ``tokenizers`` packages.
    """

    def __init__(self, spark: SparkSession, model_dir: str, max_tokens: int = 512):
        contents = (
            _read_file(spark, f"{model_dir}/{name}")
            for name in ("model.onnx", "tokenizer.json")
        )
        self._parts = spark.sparkContext.broadcast((*contents, max_tokens))

    def fingerprint(self) -> str:
        """Return an identifier derived from the model, tokenizer and window size."""
        model, tokenizer, max_tokens = self._parts.value
        digests = (
            hashlib.sha256(artifact).hexdigest()[:20] for artifact in (model, tokenizer)
        )
        return "-".join(["model", *digests, str(max_tokens)])

    def __call__(self, term_sets: DataFrame) -> DataFrame:
        broadcast_model_args = self._parts

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = _OnnxModel(*broadcast_model_args.value)
            for batch in batches:
                vectors = model.encode(
                    [", ".join(terms) for terms in batch["terms"].to_pylist()]
                )
                yield batch.append_column(
                    "embedding", pa.array(vectors, pa.list_(pa.float64()))
                )

        return (
            term_sets.select("terms")
            .repartition(get_shuffle_partitions(term_sets.sparkSession))
            .mapInArrow(encode, "terms array<string>, embedding array<double>")
            .selectExpr("terms", "array_size(terms) AS known_terms", "embedding")
        )


def _read_file(spark: SparkSession, path: str) -> bytes:
    file_df = spark.read.format("binaryFile").load(path)
    if file_df.select("length").first()[0] > _MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to send to the executors")
    return bytes(file_df.select("content").first()[0])


def embed_texts(texts: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``known_terms``, ``unknown_terms`` and ``embedding`` columns for the term list in ``text``.

    Term sets are normalized and deduplicated first, so each distinct set is encoded only once.
    """
    with_terms = materialize(texts.withColumn("terms", to_term_set("text")))
    encoded = encoder(with_terms.select("terms").distinct())
    return with_terms.join(splittable(encoded), "terms").selectExpr(
        *texts.columns,
        "known_terms",
        "array_size(terms) - known_terms AS unknown_terms",
        "embedding",
    )
