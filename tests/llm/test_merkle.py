import hashlib
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from jobmart.llm.merkle import Manifest, find_differences, verify_rows, write_manifest
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, to_multiset

COLUMNS = ("doc_id", "lang", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(values) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_proof(
    nodes: list[str], index: int, node_hash: str, fanout: int
) -> tuple[str, list[str], str]:
    """Return the Merkle root, the proof for the node at ``index``, and the root recomputed from ``node_hash``."""
    proof = []
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, fanout))
        index, offset = divmod(index, fanout)
        left = sibling_groups[index][:offset]
        right = sibling_groups[index][offset + 1 :]
        nodes = [digest(*group) for group in sibling_groups]
        node_hash = digest(*left, node_hash, *right)
        proof += [*left, *right]
    return nodes[0], proof, node_hash


def reference_verify_rows(leaves: list[tuple], fanout: int = 2) -> list[tuple]:
    """Return the expected ``verify_rows`` output for ``(group, id, stored_hash, current_hash)`` leaves."""
    leaves = sorted(
        leaves, key=lambda leaf: [(value is not None, value) for value in leaf[:3]]
    )
    trees = [list(members) for _, members in groupby(leaves, key=lambda leaf: leaf[0])]
    subroots = [
        reference_merkle_proof([leaf[2] for leaf in tree], 0, "", fanout)[0]
        for tree in trees
    ]
    results = []
    for tree_index, tree in enumerate(trees):
        for leaf_index, (_, doc_id, stored_hash, current_hash) in enumerate(tree):
            subroot, leaf_proof, computed_hash = reference_merkle_proof(
                [leaf[2] for leaf in tree], leaf_index, current_hash, fanout
            )
            root, subroot_proof, computed_hash = reference_merkle_proof(
                subroots, tree_index, computed_hash, fanout
            )
            results.append(
                (
                    doc_id,
                    stored_hash,
                    subroot,
                    root,
                    leaf_proof + subroot_proof,
                    computed_hash,
                    computed_hash == root,
                )
            )
    return results


def documents(spark, rows):
    docs_df = spark.createDataFrame(
        rows, "doc_id long, lang string, text string"
    ).repartition(3)
    return docs_df.withColumns(
        {name: F.lit("taken") for name in ("id", "hash", "node", "root", "ordinal")}
    )


@pytest.mark.parametrize(
    ("fanout", "tile_nodes", "solo_steps"), [(2, 8, 4), (5, 1_024, 50)]
)
def test_proofs_match_in_memory_reference(
    spark, tmp_path, fanout, tile_nodes, solo_steps
):
    rows = [
        *((doc_id, "en", f"text {doc_id}") for doc_id in range(-20, 513)),
        *(
            (1_000 + i, None, text)
            for i, text in enumerate([*EDGE_CASE_TEXTS, "-", generate_text(1, 100_000)])
        ),
        *((2_000 + i, "de", "equal") for i in range(16)),
        *((3_000 + i, lang, "lone") for i, lang in enumerate(["", "Z", "￿", "😀"])),
        *[
            (4_000, "fr", "same row"),
            (4_000, "fr", "same row"),
            (4_000, "fr", "other"),
            (None, "fr", "no id"),
        ],
    ]
    altered_rows = [
        (doc_id, lang, "altered" if doc_id is not None and doc_id % 7 == 0 else text)
        for doc_id, lang, text in rows
    ]
    write_manifest(
        documents(spark, rows),
        str(tmp_path),
        COLUMNS,
        "doc_id",
        "lang",
        fanout,
        tile_nodes,
    )

    manifest = Manifest.read(spark, str(tmp_path))
    actual = verify_rows(
        documents(spark, altered_rows), manifest, COLUMNS, solo_steps=solo_steps
    ).collect()

    leaves = [
        (row[1], row[0], reference_leaf_hash(row), reference_leaf_hash(altered_row))
        for row, altered_row in zip(rows, altered_rows, strict=True)
    ]
    assert to_multiset(actual) == to_multiset(reference_verify_rows(leaves, fanout))
    assert all(
        row.verified == (row.doc_id is None or row.doc_id % 7 > 0) for row in actual
    )
    assert manifest.root() == actual[0].root


def test_single_leaf_is_root_and_missing_row_fails_verification(spark, tmp_path):
    manifest = write_manifest(
        documents(spark, [(1, None, "é")]), str(tmp_path), COLUMNS
    )
    leaf_hash = digest("1:1", "-", "2:é")
    actual = verify_rows(
        documents(spark, [(2, None, "unlisted")]), manifest, COLUMNS
    ).collect()
    assert [tuple(row) for row in actual] == [
        (1, leaf_hash, leaf_hash, leaf_hash, [], None, False)
    ]


def test_empty_table_has_no_root(spark, tmp_path):
    manifest = write_manifest(
        documents(spark, []), str(tmp_path), COLUMNS, group_col="lang"
    )
    assert (
        manifest.root() is None
        and verify_rows(documents(spark, []), manifest, COLUMNS).collect() == []
    )
    assert find_differences(
        documents(spark, [(1, None, None)]), manifest, COLUMNS
    ).collect() == [(1, "added", 0, 1)]


def test_detects_added_duplicated_removed_and_altered_rows(spark, tmp_path):
    unchanged_rows = [(1, "en", generate_text(1, 100_000)), (2, "en", "doubled")]
    duplicate_row = (3, "en", "listed twice")
    original_rows = [
        *unchanged_rows,
        duplicate_row,
        duplicate_row,
        (4, "de", None),
        (None, "de", "no id"),
    ]
    current_rows = [
        *unchanged_rows,
        unchanged_rows[1],
        duplicate_row,
        (4, "de", ""),
        (5, "fr", "slipped in"),
    ]
    manifest = write_manifest(
        documents(spark, original_rows), str(tmp_path), COLUMNS, group_col="lang"
    )

    def collect_differences(rows):
        return to_multiset(
            find_differences(documents(spark, rows), manifest, COLUMNS).collect()
        )

    assert collect_differences(original_rows[::-1]) == to_multiset([])
    assert collect_differences(current_rows) == to_multiset(
        [
            (2, "added", 0, 1),
            (3, "removed", 1, 0),
            (4, "altered", 1, 1),
            (5, "added", 0, 1),
            (None, "removed", 1, 0),
        ]
    )
    assert collect_differences([]) == to_multiset(
        (doc_id, "removed", 1 + (doc_id == 3), 0) for doc_id in (1, 2, 3, 4, None)
    )
