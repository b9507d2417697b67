"""Validate PageRank and connected components against exact solutions."""

import random

import pytest

from jobmart.operators import graph
from jobmart.operators.graph import connected_components, page_rank
from jobmart.runtime import create_local_df
from jobmart.schemas import LONG, STRING, make_struct
from tests.quality import exact_page_rank


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    chain = [f"c{n}" for n in random.Random(0).sample(range(600), 600)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((f"leaf{n}", "the hub") for n in range(300)),
        ("x", "x"),
    ]
    materialize_calls = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialize_calls.append(1) or original_materialize(df),
    )

    components = dict(
        connected_components(
            create_local_df(spark, edges * 2, make_struct(a=STRING, b=STRING))
        ).collect()
    )

    leaves = [f"leaf{n}" for n in range(1, 300)]
    assert components == dict.fromkeys(set(chain) - {"c0"}, "c0") | dict.fromkeys(
        [*leaves, "the hub"], "leaf0"
    )
    assert len(materialize_calls) <= 12


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param(
            [("hub", f"leaf{n}", n * n + 1) for n in range(40)] + [("x", "y", 1)],
            id="star and island",
        ),
        pytest.param(
            [(f"n{n}", f"n{n + 1}", 3 ** (n % 9)) for n in range(60)], id="uneven path"
        ),
    ],
)
def test_page_rank_is_within_tolerance_on_slow_mixing_graphs(spark, edges):
    ranked = page_rank(
        create_local_df(spark, edges, make_struct(a=STRING, b=STRING, weight=LONG))
    ).collect()
    symmetric_edges = {
        pair: weight for a, b, weight in edges for pair in ((a, b), (b, a))
    }
    assert {row.node: row.score for row in ranked} == pytest.approx(
        exact_page_rank(symmetric_edges), rel=5e-4
    )
    assert sum(row.score for row in ranked) == pytest.approx(1, abs=1e-12)
