"""Inverted index over one shard of term lists, searched with block-max MaxScore.

See Turtle and Flood (1995), and Ding and Suel (2011). Items are split into blocks of increasing size, each with
a posting list per term and that list's maxima. In each block, a query's most frequent terms are non-essential
as long as together they cannot beat its threshold. Only the posting lists of the rarer, essential terms are read.
These give partial scores, and only the items that could still reach the top k are scored in full.

Blocks are built one at a time and stored in compact dtypes, so indexing needs little more memory than the shard.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobmart.operators.search.shards import (
    COSINE_SCALE,
    TopKBuffer,
    SearchMetrics,
    PairFilter,
)
from jobmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_FIRST_BLOCK, _LARGEST_BLOCK = 64, 2**14
_POSTINGS_PER_BLOCK = 2**18
_QUERY_TERMS_AT_ONCE = 2**14
_QUERIES_AT_ONCE = 2**9
_POSTINGS_AT_ONCE, _PAIRS_AT_ONCE = 2**16, 2**21


@dataclass(frozen=True)
class SimilarityMeasure:
    """A similarity between term lists, quantized to ``1 / ticks`` for ranking. Scores that round to 0 are dropped."""

    name: str
    ticks: int
    # If true, use the cosine similarity of the ``weights``; otherwise count shared terms.
    weighted: bool = False
    # If true, divide the shared term count by the size of the union.
    over_union: bool = False

    def score(
        self, dot_product: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (
            dot_product / (size + other_size - dot_product)
            if self.over_union
            else dot_product
        )

    def overlap(self, sq_norm: np.ndarray, other_sq_norm: np.ndarray) -> np.ndarray:
        """Return an upper bound on the dot product of two subvectors, given their squared norms."""
        return (
            np.sqrt((sq_norm + 1e-8) * (other_sq_norm + 1e-8))
            if self.weighted
            else np.minimum(sq_norm, other_sq_norm)
        )


SHARED_TERMS = SimilarityMeasure("shared_terms", 1)
JACCARD = SimilarityMeasure("jaccard", 2**38, over_union=True)
COSINE = SimilarityMeasure("cosine", COSINE_SCALE, weighted=True)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _grouped_cumsum(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return cumulative sums that reset at the start of each contiguous group."""
    totals = np.cumsum(values)
    starts = _run_starts(group_ids)
    return totals - np.repeat(
        (totals - values)[starts], np.diff(starts, append=len(values))
    )


def _iter_batches_by_cost(
    costs: np.ndarray, group_ids: np.ndarray, limit: int
) -> Iterator[slice]:
    """Yield slices that never split a group and cost less than ``limit``, excluding their last group."""
    starts = _run_starts(group_ids)
    boundaries = [
        *starts[_run_starts((np.cumsum(costs) - costs)[starts] // limit)],
        len(costs),
    ]
    return map(slice, boundaries, boundaries[1:])


class _Entries(NamedTuple):
    """Term lists in sparse coordinate (COO) format, each row ordered from most to least frequent term."""

    owners: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, term_lists: pa.Table, vocabulary: pa.Array) -> "_Entries":
        """Flatten term lists, L2-normalizing the weights before dropping out-of-vocabulary terms."""
        row_idx = np.repeat(np.arange(len(term_lists)), _get_term_counts(term_lists))
        terms = np.asarray(
            pc.index_in(pc.list_flatten(term_lists["terms"]), vocabulary).fill_null(-1),
            np.int64,
        )
        weights = _flatten_weights(term_lists)
        norms = np.sqrt(np.bincount(row_idx, weights**2))
        entries = cls(
            row_idx, terms, weights / np.where(norms > 0, norms, 1)[row_idx]
        ).take(terms >= 0)
        return entries.take(np.lexsort((entries.terms, entries.owners)))

    def take(self, indices: np.ndarray | slice) -> "_Entries":
        return self._make(column[indices] for column in self)

    def under(self, measure: SimilarityMeasure) -> "_Entries":
        return (
            self
            if measure.weighted
            else self._replace(values=np.ones(len(self.values)))
        )


def _get_term_counts(term_lists: pa.Table) -> np.ndarray:
    return np.asarray(pc.list_value_length(term_lists["terms"]), np.int64)


def _flatten_weights(term_lists: pa.Table) -> np.ndarray:
    if "weights" not in term_lists.column_names:
        return np.ones(_get_term_counts(term_lists).sum())
    return np.asarray(pc.list_flatten(term_lists["weights"]))


def _split_into_blocks(items: pa.Table, measure: SimilarityMeasure) -> list[np.ndarray]:
    """Return the item indices of each block, in scan order for ``measure``.

    Shared term counts tie often and ties are broken by the smallest id, so their blocks are in id order. Other
    measures sort by ascending vector norm, which puts the largest weights at the head of every posting list.
    """
    sizes = _get_term_counts(items)
    ranks = np.arange(len(items))
    if measure.weighted:
        sort_keys = np.add.reduceat(
            _flatten_weights(items) ** 2, np.cumsum(sizes) - sizes
        )
    else:
        sort_keys = sizes * measure.over_union
    order = np.argsort(sort_keys, kind="stable")
    full_blocks = np.maximum(
        ranks // _LARGEST_BLOCK, np.cumsum(sizes[order]) // _POSTINGS_PER_BLOCK
    )
    return np.split(
        order,
        _run_starts((2 * np.log2(1 + ranks / _FIRST_BLOCK)).astype(int) + full_blocks)[
            1:
        ],
    )


class _QueryBatch:
    """A batch of queries, stored as sparse ``entries`` and as a dense matrix with a column per term in the batch."""

    def __init__(self, entries: _Entries, sizes: np.ndarray, vocab_size: int):
        self.entries, self.sizes = entries, sizes
        terms, columns = np.unique(entries.terms, return_inverse=True)
        self._columns = np.zeros(vocab_size, np.int64)
        self._table = np.zeros((len(sizes), len(terms) + 1))
        self._columns[terms], self._table[entries.owners, columns + 1] = (
            np.arange(len(terms)) + 1,
            entries.values,
        )

    def values(
        self, query_idx: np.ndarray, lengths: np.ndarray, terms: np.ndarray
    ) -> np.ndarray:
        """Look up each query's weights for its segment of ``terms``, returning zero for missing terms."""
        return self._table.take(
            np.repeat(query_idx * self._table.shape[1], lengths)
            + self._columns.take(terms)
        )


class _IndexBlock:
    """The term vectors and posting lists for one block of a shard's items."""

    def __init__(
        self,
        items: pa.Table,
        item_idx: np.ndarray,
        vocabulary: pa.Array,
        measure: SimilarityMeasure,
    ):
        items = items.take(item_idx)
        dtype = np.float64 if measure.weighted else np.float32
        row_idx, terms, values = _Entries.of(items, vocabulary).under(measure)
        self.measure = measure
        self.places = item_idx
        self.sizes = _get_term_counts(items)
        self.first_item, self.least_size = item_idx.min(), self.sizes.min()
        self.first_entries = np.cumsum(self.sizes) - self.sizes
        self.entry_terms = terms.astype(np.int32)
        self.entry_values = values.astype(dtype)

        term_order = np.argsort(terms, kind="stable")
        self.starts = _run_starts(terms[term_order])
        self.terms, self.lengths = terms[term_order[self.starts]], np.diff(
            self.starts, append=len(terms)
        )
        # An entry's prefix covers its own term and all more frequent terms in its item. ``max_reaches`` holds the
        # largest squared prefix norm per posting list, and ``rests`` each one excluding the entry's own term.
        prefix_sq_norms, values = (
            _grouped_cumsum(values**2, row_idx)[term_order],
            values[term_order],
        )
        self.max_values, self.max_reaches = (
            np.maximum.reduceat(arr, self.starts) for arr in (values, prefix_sq_norms)
        )
        self.holders = row_idx[term_order].astype(np.uint16)
        self.values = values.astype(dtype)
        self.rests = (prefix_sq_norms - values**2).astype(dtype)

    def candidates(
        self, batch: _QueryBatch, top_k: TopKBuffer
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the query-item pairs that share an essential term, with upper bounds on their scores."""
        measure, sizes = self.measure, batch.sizes
        list_idx = np.searchsorted(self.terms, batch.entries.terms)
        in_block = self.terms.take(list_idx, mode="clip") == batch.entries.terms
        (query_idx, _, values), list_idx = (
            batch.entries.take(in_block),
            list_idx[in_block],
        )

        # Upper bound on an item's score if this is the rarest term it shares with the query.
        term_bounds = values * self.max_values[list_idx]
        norm_bounds = measure.overlap(
            _grouped_cumsum(values**2, query_idx), self.max_reaches[list_idx]
        )
        max_products = np.minimum(_grouped_cumsum(term_bounds, query_idx), norm_bounds)
        upper_bounds = measure.score(
            max_products, sizes[query_idx], np.maximum(max_products, self.least_size)
        )
        essential = (
            _grouped_cumsum(
                top_k.may_enter(query_idx, upper_bounds, self.first_item).astype(int),
                query_idx,
            )
            > 0
        )
        skipped_bounds, skipped_sq_norms = (
            np.bincount(query_idx, arr * ~essential, len(sizes))
            for arr in (term_bounds, values**2)
        )

        query_idx, values, list_idx = (
            query_idx[essential],
            values[essential],
            list_idx[essential],
        )
        costs = self.lengths[list_idx]
        costs[_run_starts(query_idx)] += (
            len(self.sizes) * _POSTINGS_AT_ONCE // _PAIRS_AT_ONCE
        )
        for chunk in _iter_batches_by_cost(costs, query_idx, _POSTINGS_AT_ONCE):
            pair_queries, pair_items, partial, residuals = self._partial_products(
                query_idx[chunk], values[chunk], list_idx[chunk]
            )
            max_products = partial + np.minimum(
                skipped_bounds[pair_queries],
                measure.overlap(skipped_sq_norms[pair_queries], residuals),
            )
            yield pair_queries, pair_items, measure.score(
                max_products, sizes[pair_queries], self.sizes[pair_items]
            )

    def _partial_products(
        self, query_idx: np.ndarray, values: np.ndarray, list_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query-item pairs in the given posting lists, with partial dot products and residuals.

        A residual is an upper bound on the item's squared norm over its more frequent terms.
        """
        lengths = self.lengths[list_idx]
        rows = np.cumsum(np.diff(query_idx, prepend=query_idx[0]) > 0)
        postings = _concat_ranges(self.starts[list_idx], lengths)
        items = self.holders.take(postings)
        positions = np.arange(len(postings))
        pair_keys = np.repeat(rows * len(self.sizes), lengths) + items
        # Deduplicate to one posting per pair. Any would be correct, but the first has the smallest residual.
        slots = np.empty((rows[-1] + 1) * len(self.sizes), np.int32)
        slots[pair_keys[::-1].copy()] = positions[::-1].astype(np.int32)
        first_positions = slots.take(pair_keys)
        products = np.bincount(
            first_positions, np.repeat(values, lengths) * self.values.take(postings)
        )
        unique_idx = np.flatnonzero(first_positions == positions)
        pair_queries = np.repeat(query_idx, lengths).take(unique_idx)
        return (
            pair_queries,
            items.take(unique_idx).astype(np.int64),
            products.take(unique_idx),
            self.rests.take(postings.take(unique_idx)),
        )

    def scores(
        self, batch: _QueryBatch, query_idx: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for the given pairs from the items' full vectors."""
        sizes = self.sizes[items]
        products = np.zeros(len(items))
        for chunk in _iter_batches_by_cost(
            sizes, np.arange(len(items)), _POSTINGS_AT_ONCE
        ):
            lengths = sizes[chunk]
            entries = _concat_ranges(self.first_entries[items[chunk]], lengths)
            contributions = batch.values(
                query_idx[chunk], lengths, self.entry_terms.take(entries)
            )
            if self.measure.weighted:
                contributions *= self.entry_values.take(entries)
            products[chunk] = np.add.reduceat(
                contributions, np.cumsum(lengths) - lengths
            )
        return self.measure.score(products, batch.sizes[query_idx], sizes)


class TermIndex:
    """Inverted index over one shard of items, built once for all ``measures``. Items must be sorted by id."""

    def __init__(
        self,
        items: pa.Table,
        k: int,
        measures: Sequence[SimilarityMeasure],
        allowed: PairFilter | None = None,
        meter: SearchMetrics | None = None,
    ):
        self.ids = items["id"]
        self.sizes = _get_term_counts(items)
        self.k = k
        self.allowed = allowed
        self.meter = meter
        doc_freqs = pa.table(
            pc.value_counts(pc.list_flatten(items["terms"])).flatten(),
            ["term", "holders"],
        )
        self.vocabulary = doc_freqs.sort_by([("holders", "descending")])[
            "term"
        ].combine_chunks()
        self.walks = {
            measure: [
                _IndexBlock(items, item_idx, self.vocabulary, measure)
                for item_idx in _split_into_blocks(items, measure)
            ]
            for measure in measures
        }
        self.items = items.select(
            [name for name in items.column_names if name not in ("terms", "weights")]
        )

    def __call__(self, queries: pa.Table) -> pa.Table:
        """Return each query's top-k items per ``measure`` that beat the threshold in the column named after it."""
        results, sizes = [], _get_term_counts(queries)
        predicate = self.allowed(queries, self.items) if self.allowed else None
        costs = np.maximum(sizes, _QUERY_TERMS_AT_ONCE // _QUERIES_AT_ONCE)
        for chunk in _iter_batches_by_cost(
            costs, np.arange(len(queries)), _QUERY_TERMS_AT_ONCE
        ):
            entries = _Entries.of(queries[chunk], self.vocabulary)
            for measure in self.walks:
                batch = _QueryBatch(
                    entries.under(measure), sizes[chunk], len(self.vocabulary)
                )
                results.append(
                    self._best(queries[chunk], batch, measure, predicate, chunk.start)
                )
        return pa.concat_tables(results)

    def _best(
        self,
        queries: pa.Table,
        batch: _QueryBatch,
        measure: SimilarityMeasure,
        predicate: Callable | None,
        query_offset: int,
    ) -> pa.Table:
        top_k = TopKBuffer(
            queries[measure.name], self.ids, self.k, measure.ticks, least=1
        )
        for block in self.walks[measure]:
            for query_idx, item_idx, upper_bounds in block.candidates(batch, top_k):
                selected = np.flatnonzero(
                    top_k.may_enter(query_idx, upper_bounds, block.places[item_idx])
                )
                if predicate:
                    selected = selected[
                        predicate(
                            query_offset + query_idx[selected],
                            block.places[item_idx[selected]],
                        )
                    ]
                query_idx = query_idx[selected]
                item_idx = item_idx[selected]
                top_k.offer(
                    query_idx,
                    block.places[item_idx],
                    block.scores(batch, query_idx, item_idx),
                )
                if self.meter:
                    self.meter.count(len(upper_bounds), len(item_idx))
        query_idx, item_idx, scores = top_k.found()
        if measure.over_union:
            # The quantized Jaccard index is precise enough to recover the intersection size, and so the exact score.
            sizes = batch.sizes[query_idx], self.sizes[item_idx]
            scores = measure.score(np.rint(sum(sizes) * scores / (1 + scores)), *sizes)
        return pa.table(
            {
                "query": queries["query"].take(query_idx),
                "measure": pa.repeat(measure.name, len(item_idx)),
                "id": self.items["id"].take(item_idx),
                "score": scores,
            }
        )
