"""Benchmark decontamination: detect benchmark text in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word k-gram and selects the minimum of every
w consecutive hashes. The hash selected for an n-gram of k + w - 1 words depends only on those words, so
two texts that share such an n-gram also share a fingerprint. Training and benchmark fingerprints are
joined, and each match is expanded to the full n-grams that selected it, which are then compared exactly.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.batches import WordIndex, lengths_to_offsets, split_batches
from jobmart.llm.columns import get_id_type, select_id_and_text, named, text_or_empty
from jobmart.llm.storage import scratch_tables
from jobmart.runtime import materialize, register_pickle_by_value, splittable

register_pickle_by_value(__name__)

# Words consist of digits, letters and any non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SEED_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "span": pa.int32(),
        "first": pa.int64(),
        "context": pa.string(),
    }
)
_SEED_DDL = "struct<fingerprint: long, span: int, first: long, context: string>"
_NGRAM_COLUMNS = ["fingerprint", "span", "phrase"]
_OVERLAP_COLUMNS = ("words", "items")


def winnow(
    words: WordIndex, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the winnowing fingerprints of all n-grams of ``ngram_size`` words.

    Consecutive n-grams usually select the same fingerprint, so the result is run-length encoded. Each
    run is returned as its fingerprint, the start index of its first n-gram and its n-gram count.
    """
    ngram_starts = words.windows(ngram_size)
    if not len(ngram_starts):
        return np.zeros(0, np.uint64), ngram_starts, ngram_starts
    k = ngram_size // 2 + 1
    kgram_hashes = words.hashes(np.arange(len(words.starts) - k + 1), k)
    min_hashes = np.minimum.reduce(
        sliding_window_view(kgram_hashes, ngram_size - k + 1).T, axis=0
    )[ngram_starts]
    run_starts = np.flatnonzero(
        np.concatenate(
            [
                [True],
                (min_hashes[1:] != min_hashes[:-1])
                | (np.diff(ngram_starts) > 1)
                | (ngram_size == 1),
            ]
        )
    )
    return (
        min_hashes[run_starts],
        ngram_starts[run_starts],
        np.diff(run_starts, append=len(ngram_starts)),
    )


def _build_seeds(
    words: WordIndex, ngram_size: int, fingerprints, starts, ngram_counts
) -> tuple[np.ndarray, pa.StructArray]:
    """Return each fingerprint run's source text index and a seed with the context needed to expand it into n-grams."""
    text_indices = words.texts_of(starts)
    phrases = (
        words.phrases(starts, ngram_counts + ngram_size - 1) if len(starts) else ()
    )
    contexts = [phrase.decode(errors="replace") for phrase in phrases]
    field_values = [
        fingerprints.view(np.int64),
        np.full(len(starts), ngram_size, np.int32),
        starts - words.bounds[text_indices],
        contexts,
    ]
    return text_indices, pa.StructArray.from_arrays(
        [pa.array(v, f.type) for v, f in zip(field_values, _SEED_TYPE)],
        fields=list(_SEED_TYPE),
    )


def _expand_seeds(seeds_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each seed into one row per n-gram, with its ``start`` position in the text and its words as ``phrase``."""
    ngrams_expr = "transform(sequence(1, size(words) - span + 1), at -> array_join(slice(words, at, span), ' '))"
    return (
        seeds_df.withColumn("words", F.split("context", " "))
        .selectExpr(
            *passthrough_cols,
            "fingerprint",
            "span",
            "first",
            f"posexplode({ngrams_expr}) AS (step, phrase)",
        )
        .selectExpr(
            *passthrough_cols, "fingerprint", "span", "first + step AS start", "phrase"
        )
    )


def _build_item_seeds(items_df: DataFrame, window: int) -> DataFrame:
    def fingerprint_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ngram_sizes = np.minimum(
                WordIndex(batch["text"], SEPARATORS, lower=True).counts, window
            )
            for ngram_size in np.unique(ngram_sizes[ngram_sizes > 0]).tolist():
                subset = batch.filter(ngram_sizes == ngram_size)
                words = WordIndex(subset["text"], SEPARATORS, lower=True)
                text_indices, seeds = _build_seeds(
                    words, ngram_size, *winnow(words, ngram_size)
                )
                yield pa.record_batch(
                    {"item": subset["id"].take(text_indices), "seed": seeds}
                )

    schema = f"item {get_id_type(items_df, 'id')}, seed {_SEED_DDL}"
    return items_df.mapInArrow(fingerprint_items, schema).select("item", "seed.*")


def _build_bloom_filter(item_seeds_df: DataFrame, num_bits: int) -> np.ndarray:
    """Build a Bloom filter that sets one bit per fingerprint. Spark aggregates it to at most ``num_bits / 64`` rows."""
    bit_index = F.pmod("fingerprint", F.lit(num_bits))
    bitmasks = (
        item_seeds_df.select(bit_index.alias("slot"))
        .groupBy(F.expr("slot DIV 64 AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS value"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, np.uint64)
    bloom_filter[bitmasks["cell"].to_numpy()] = (
        bitmasks["value"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _build_document_seeds(
    docs: DataFrame, ngram_sizes: list[int], bloom_filter: np.ndarray
) -> DataFrame:
    """Return one row per document with the ``seeds`` that pass the Bloom filter. The rest are dropped before any shuffle."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def fingerprint_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = WordIndex(batch["text"], SEPARATORS, lower=True)
            index_chunks = [np.zeros(0, np.int64)]
            seed_chunks = [pa.array([], _SEED_TYPE)]
            for ngram_size in ngram_sizes:
                fingerprint_runs = winnow(words, ngram_size)
                bit_indices = fingerprint_runs[0] % (64 * len(broadcast_filter.value))
                is_candidate = (
                    broadcast_filter.value[bit_indices >> 6] >> (bit_indices & 63) & 1
                ).astype(bool)
                text_indices, seeds = _build_seeds(
                    words,
                    ngram_size,
                    *(values[is_candidate] for values in fingerprint_runs),
                )
                index_chunks.append(text_indices)
                seed_chunks.append(seeds)
            text_indices = np.concatenate(index_chunks)
            offsets = lengths_to_offsets(
                np.bincount(text_indices, minlength=len(batch))
            ).astype(np.int32)
            seeds = pa.ListArray.from_arrays(
                offsets,
                pa.concat_arrays(seed_chunks).take(
                    np.argsort(text_indices, kind="stable")
                ),
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "copy": batch["copy"],
                    "n_words": words.counts,
                    "seeds": seeds,
                }
            )

    schema = f"id {get_id_type(docs, 'id')}, copy long, n_words long, seeds array<{_SEED_DDL}>"
    return docs.withColumn("copy", F.xxhash64("text")).mapInArrow(
        fingerprint_documents, schema
    )


def _positions_to_spans(positions: Column) -> Column:
    """Collapse sorted distinct positions into contiguous ``[start, end)`` spans."""
    starts = F.filter(
        positions, lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, index: ~F.get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


def _build_candidate_ngrams(
    docs: DataFrame,
    items_df: DataFrame,
    window: int,
    filter_bits: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents with their seeds, the document n-grams that share a fingerprint with an item, and the item n-grams."""
    if window < 1 or not 64 <= filter_bits <= 2**28 or filter_bits & filter_bits - 1:
        raise ValueError(
            "window must be positive, and filter_bits a power of two from 2**6 to 2**28"
        )
    item_seeds_df = checkpoint(_build_item_seeds(items_df, window))
    ngram_sizes = sorted(item_seeds_df.agg(F.collect_set("span")).first()[0])
    doc_seeds_df = checkpoint(
        _build_document_seeds(
            docs, ngram_sizes, _build_bloom_filter(item_seeds_df, filter_bits)
        )
    )
    matched_seeds_df = doc_seeds_df.select("id", "copy", F.inline("seeds")).join(
        splittable(item_seeds_df.select("fingerprint").distinct()),
        "fingerprint",
        "left_semi",
    )
    return (
        doc_seeds_df,
        _expand_seeds(matched_seeds_df, "id", "copy"),
        _expand_seeds(item_seeds_df, "item"),
    )


def _compute_overlaps(
    docs: DataFrame, items_df: DataFrame, window: int, filter_bits: int
) -> DataFrame:
    """Compute the overlapping word spans and matching benchmark items for each document.

    Document n-grams are joined to distinct phrases, then each document is joined once to each distinct
    set of items. This avoids row explosion when many items share the same prompt.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        doc_seeds_df, doc_ngrams_df, item_ngrams_df = _build_candidate_ngrams(
            docs, items_df, window, filter_bits, checkpoint
        )
        items_by_ngram_df = item_ngrams_df.groupBy(*_NGRAM_COLUMNS).agg(
            F.expr("sort_array(collect_set(item)) AS items")
        )
        phrases_df = checkpoint(
            items_by_ngram_df.withColumn(
                "item_set", F.expr("unhex(sha2(to_json(items), 256))")
            )
        )
        matched_df = checkpoint(
            doc_ngrams_df.join(phrases_df.drop("items"), _NGRAM_COLUMNS)
            .groupBy("id", "copy", "item_set")
            .agg(
                F.expr(
                    "array_distinct(flatten(collect_set(sequence(start, start + span - 1)))) AS words"
                )
            )
        )
        overlaps_df = (
            matched_df.join(
                splittable(phrases_df.select("item_set", "items").distinct()),
                "item_set",
            )
            .groupBy(F.col("id").alias("found_id"), F.col("copy").alias("found_copy"))
            .agg(
                *(
                    F.expr(
                        f"sort_array(array_distinct(flatten(collect_list({name})))) AS {name}"
                    )
                    for name in _OVERLAP_COLUMNS
                )
            )
        )
        result_df = doc_seeds_df.join(
            overlaps_df, F.expr("id <=> found_id AND copy = found_copy"), "left"
        )
        result_df = result_df.withColumns(
            {name: F.coalesce(name, F.array()) for name in _OVERLAP_COLUMNS}
        )
        n_hit = F.size("words").cast("long").alias("n_hit")
        spans = _positions_to_spans(F.col("words")).alias("spans")
        return materialize(
            result_df.select("id", "copy", "n_words", n_hit, spans, "items")
        )


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    filter_bits: int = 2**26,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find where each document matches ``window`` consecutive words of a benchmark item, or all of a shorter item.

    Returns the id, ``n_words``, ``n_hit`` (the number of matched words), their ``spans`` as ``[start, end)``
    word positions, and the sorted ids of the matched ``items``. ASCII letters are lowercased before matching.

    Documents are scanned once and never shuffled. Only a Bloom filter of ``filter_bits`` bits is broadcast,
    regardless of benchmark size; an undersized filter slows the job down but never misses a match.

    Null text has no words, and items without words match nothing. The output has one row per input row,
    including duplicate rows and null ids. Items with the same id are listed once, and an item with a null
    id contributes matched words but is not listed. An empty benchmark produces no matches, and empty
    ``docs`` produces no rows. Long texts are not truncated. Other columns are ignored.
    """
    items_df = select_id_and_text(benchmark, item_id_col, item_text_col)
    overlaps_df = _compute_overlaps(
        select_id_and_text(docs, id_col, text_col), items_df, window, filter_bits
    )
    return overlaps_df.drop("copy").withColumnRenamed("id", id_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    filter_bits: int = 2**26,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Drop rows that overlap the benchmark, as defined by ``find_benchmark_overlap``. All columns are preserved."""
    items_df = select_id_and_text(benchmark, item_id_col, item_text_col)
    with scratch_tables(docs.sparkSession) as checkpoint:
        _, doc_ngrams_df, item_ngrams_df = _build_candidate_ngrams(
            select_id_and_text(docs, id_col, text_col),
            items_df,
            window,
            filter_bits,
            checkpoint,
        )
        matched_ngrams_df = doc_ngrams_df.join(
            splittable(item_ngrams_df.select(*_NGRAM_COLUMNS).distinct()),
            _NGRAM_COLUMNS,
            "left_semi",
        )
        contaminated_df = materialize(matched_ngrams_df.select("id", "copy").distinct())
    text_hash = F.xxhash64(text_or_empty(text_col))
    keyed_df = docs.select(
        named(id_col).alias("id"), text_hash.alias("copy"), F.struct("*").alias("row")
    )
    join_condition = F.expr("docs.id <=> found.id AND docs.copy = found.copy")
    return (
        keyed_df.alias("docs")
        .join(contaminated_df.alias("found"), join_condition, "left_anti")
        .select("row.*")
    )
