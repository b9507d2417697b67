"""Predicates that restrict which query-item pairs may match; see ``shards.PairFilter``."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _build_equality_predicate(
    column: str, queries: pa.Table, items: pa.Table
) -> PairPredicate:
    """Build a predicate that tests query-item pairs for equality on ``column``. Nulls never match."""
    distinct_values = pc.unique(queries[column]).drop_null()
    query_codes = np.asarray(
        pc.index_in(queries[column], distinct_values).fill_null(-1)
    )
    item_codes = np.asarray(pc.index_in(items[column], distinct_values).fill_null(-2))
    return lambda query_idx, item_idx: query_codes[query_idx] == item_codes[item_idx]


def other_company(queries: pa.Table, items: pa.Table) -> PairPredicate:
    """Build a predicate that accepts pairs of postings whose companies differ or where either is null."""
    is_same_company = _build_equality_predicate("company", queries, items)
    return lambda query_idx, item_idx: ~is_same_company(query_idx, item_idx)


def can_apply(seekers: pa.Table, postings: pa.Table) -> PairPredicate:
    """Build a predicate that checks a seeker against a posting's region, minimum experience and minimum education."""
    is_same_region = _build_equality_predicate("region", seekers, postings)
    years = np.asarray(seekers["years"])
    education = np.asarray(seekers["education"])
    min_years = np.asarray(postings["min_years"])
    min_education = np.asarray(postings["min_education"])
    return lambda seeker, job: (
        is_same_region(seeker, job)
        & (years[seeker] >= min_years[job])
        & (education[seeker] >= min_education[job])
    )
