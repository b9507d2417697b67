import numpy as np
import pyarrow as pa
import pytest

from jobmart.llm import near_duplicates
from jobmart.llm.minhash import MinHashConfig
from jobmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_documents_df,
    reference_components,
    generate_text,
)

# Two synthetic words constructed to have the same hash.
HASH_COLLISION_PAIR = ("abcdefghijklmnop", "yoaouopz^3aa\\^4g")


def generate_near_duplicate_texts() -> list[str | None]:
    base_text = generate_text(1, 120)
    passage = generate_text(2, 100)
    chain_words = generate_text(3, 400).split()
    return [
        *(replace_random_words(base_text, seed % 7, seed) for seed in range(70)),
        *(
            f"{passage} {generate_text(100 + suffix_length, suffix_length)}"
            for suffix_length in range(1, 60, 2)
        ),
        # Sliding windows form a chain in which only adjacent texts are near duplicates.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        base_text.upper(),
        *("a b c", "A  b\tc", "a b c d", "x x x x", "x x x x x x"),
        *HASH_COLLISION_PAIR,
        " ".join(f"{word} and the same" for word in HASH_COLLISION_PAIR),
        generate_text(4, 30_000),
        replace_random_words(generate_text(4, 30_000), 100, 1),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


def test_groups_match_brute_force_with_small_tiles(spark):
    texts = generate_near_duplicate_texts()
    doc_ids = np.random.default_rng(0).permutation(len(texts)).tolist()
    expected = reference_components(dict(zip(doc_ids, texts)), 4)
    actual = find_near_duplicate_groups(
        create_documents_df(spark, zip(doc_ids, texts)),
        MinHashConfig(shingle_words=4),
        tile_weight=5000,
    ).collect()
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in actual
    } == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (7, "lone"),
        (7, "lone"),
        (8, None),
        (9, None),
        (None, "no id"),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema.simpleString() == docs_df.schema.simpleString()
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 7, 8, 9]


def test_hash_collision_pair_has_equal_hashes():
    assert np.array_equal(*MinHashConfig().shingle_sets(pa.array(HASH_COLLISION_PAIR)))


def test_pages_sharing_only_a_template_are_not_compared(spark, monkeypatch):
    """The pages are 71% similar, and one has a near duplicate. An ID with two texts is counted once."""
    pages = [
        f"{generate_text(1, 150)} {generate_text(100 + page, 30)}"
        for page in range(1_000)
    ]
    rows = [
        *enumerate(pages),
        (1_000, f"{pages[7]} more"),
        (1_001, "one text"),
        (1_001, "another"),
    ]
    compared_ids = []
    original_bucket_tiles = near_duplicates._bucket_tiles

    def spy_bucket_tiles(members, tile_weight):
        compared_ids.extend(
            doc_id for (doc_id,) in members.select("id").distinct().collect()
        )
        return original_bucket_tiles(members, tile_weight)

    monkeypatch.setattr(near_duplicates, "_bucket_tiles", spy_bucket_tiles)
    actual = find_near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert len(actual) == 1_002 and [
        (row.doc_id, row.component_id) for row in actual if not row.kept
    ] == [(1_000, 7)]
    assert sorted(compared_ids) == [7, 1_000]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_similarity_threshold_is_inclusive():
    config = MinHashConfig()
    assert config.linked(np.arange(8), np.arange(10))
    assert not config.linked(np.arange(8), np.arange(11))


@pytest.mark.parametrize(("shared", "survivors"), [(80, 2000), (45, 0)])
def test_bayesian_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    shared, survivors
):
    config = MinHashConfig()
    n_exclusive = (100 - shared) // 2
    unions = np.random.default_rng(1).integers(0, 2**64, (2000, 100), np.uint64)
    shingle_sets = [*unions[:, : shared + n_exclusive], *unions[:, n_exclusive:]]
    signatures = np.frombuffer(
        b"".join(map(config.signature, shingle_sets)), np.uint8
    ).reshape(len(shingle_sets), -1)
    assert (
        len(config.plausible(signatures, np.arange(2000), 2000 + np.arange(2000)))
        == survivors
    )


def test_signature_does_not_truncate_long_text():
    config = MinHashConfig()
    text = generate_text(1, 60_000)
    all_shingles, prefix_shingles = config.shingle_sets(pa.array([text, text[:20_000]]))
    assert len(all_shingles) > 59_000 and config.signature(
        all_shingles
    ) != config.signature(prefix_shingles)


def test_disables_auto_broadcast_and_preserves_session_config(spark, monkeypatch):
    plans = []
    dataframe_cls = type(spark.range(0))
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    original_write = dataframe_cls.write.fget

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: original_write(capture_plan(df)))
    )
    spark.conf.set(threshold_key, "64m")
    try:
        deduplicated_df = capture_plan(
            drop_near_duplicates(
                create_documents_df(
                    spark,
                    enumerate(
                        [
                            generate_text(1, 200),
                            replace_random_words(generate_text(1, 200), 1, 0),
                            "b",
                        ]
                    ),
                )
            )
        )
        assert spark.conf.get(threshold_key) == "64m"
    finally:
        spark.conf.unset(threshold_key)

    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2]
    assert len(plans) > 8 and not [plan for plan in plans if "Broadcast" in plan]
    assert spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
