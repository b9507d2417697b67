"""Group near-duplicate documents as the connected components of verified MinHash matches.

Connected components only need a spanning set of edges, so the pairs in an LSH bucket are never materialized:

1. Documents with identical word sequences are deduplicated.
2. Each document that shares a band is verified against a single leader, the most central document in
   its buckets. This connects a near-duplicate cluster of any size with one comparison per document.
3. In buckets that are not yet fully connected, documents with too many unique shingles to reach the
   similarity threshold are pruned. This avoids comparing pages that only share a template.
4. The rest are compared with each other and with the connected documents. This runs in bounded-size tiles
   using only signatures, and texts are fetched only for pairs that pass the Bayesian test. No candidate
   that could match is dropped, regardless of bucket size.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.batches import (
    flatten_binary_column,
    split_batches,
    concat_ranges,
    find_run_offsets,
    slice_by_weight,
    rebatch_by_key,
)
from jobmart.llm.columns import named, text_or_empty
from jobmart.llm.minhash import MinHashConfig
from jobmart.llm.storage import scratch_tables
from jobmart.operators.graph import connected_components
from jobmart.runtime import (
    materialize,
    session_settings,
    register_pickle_by_value,
    get_shuffle_partitions,
    splittable,
)

register_pickle_by_value(__name__)

# A tile compares its LEFT rows with its RIGHT rows, or its BOTH rows with each other.
_LEFT, _BOTH, _RIGHT = 0, 1, 2
_ANY_BAND = -1
_TILE_DDL = "tile long, band int, side int, id long, label long"
# Per-row overhead added to a document's shingle count, so tiles are bounded in row count as well as text size.
_ROW_WEIGHT = 512
_PAIRS_PER_STEP = 2**17
# Every table here grows with the corpus. Spark's size estimates account for neither the per-band explode nor how
# well near duplicates compress, so only broadcast tables that runtime shuffle statistics show to be tiny.
_ADAPTIVE_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "256k",
}

Materializer = Callable[[DataFrame], DataFrame]


def _words(text: pa.Scalar) -> list[bytes]:
    return text.as_buffer().to_pybytes().lower().split()


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each text's ``n_shingles``, word digest (``content``) and MinHash ``signature``."""

    def compute_signature_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets, shingle_counts, digests = (
                list(config.shingle_sets(batch["text"])),
                [],
                [],
            )
            for hashes, words in zip(
                shingle_sets, map(_words, batch["text"]), strict=True
            ):
                all_distinct = len(hashes) > len(words) - config.shingle_words
                shingle_counts.append(
                    len(hashes if all_distinct else config.shingles_of(words))
                )
                digests.append(
                    hashlib.blake2b(b" ".join(words), digest_size=20).digest()
                )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "copy": batch["copy"],
                    "n_shingles": shingle_counts,
                    "content": digests,
                    "signature": [
                        config.signature(shingles) for shingles in shingle_sets
                    ],
                }
            )

    return texts.mapInArrow(
        compute_signature_batches,
        "id long, copy long, n_shingles long, content binary, signature binary",
    )


def _generate_candidate_pairs(
    tiles: pa.Table, config: MinHashConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs with different labels that pass the Bayesian test, each only in its first shared band."""
    sides, labels, bands = (
        tiles[name].to_numpy() for name in ("side", "label", "band")
    )
    signatures = np.frombuffer(
        flatten_binary_column(tiles["signature"])[0], np.uint8
    ).reshape(len(tiles), -1)
    offsets = find_run_offsets(tiles["tile"].to_numpy())
    row_indices = np.arange(len(tiles))
    tile_sizes = np.diff(offsets)
    left_ends = np.repeat(
        offsets[:-1] + np.add.reduceat(sides == _LEFT, offsets[:-1], dtype=np.int64),
        tile_sizes,
    )
    pair_starts = np.maximum(row_indices + 1, left_ends)
    pair_counts = np.where(
        sides == _RIGHT, 0, np.repeat(offsets[1:], tile_sizes) - pair_starts
    )
    for chunk in slice_by_weight(pair_counts, _PAIRS_PER_STEP):
        left = np.repeat(row_indices[chunk], pair_counts[chunk])
        right = concat_ranges(pair_starts[chunk], pair_counts[chunk])
        labels_differ = labels[left] != labels[right]
        left = left[labels_differ]
        right = right[labels_differ]
        is_plausible = config.plausible(signatures, left, right)
        left = left[is_plausible]
        right = right[is_plausible]
        in_first_band = (bands[left] == _ANY_BAND) | (
            bands[left] == config.first_shared_band(signatures, left, right)
        )
        yield left[in_first_band], right[in_first_band]


def _map_tiles(
    tiles: DataFrame,
    payload_col: str,
    func: Callable[[pa.Table], Iterator],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete tiles. ``payload_col`` is the column that dominates memory use."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(split_batches(batches, payload_col), "tile"):
            yield from func(table)

    partitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile", "side")
    return partitioned.mapInArrow(process_partition, schema)


def _filter_candidate_rows(
    tiles: DataFrame, candidate_docs: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Keep the tile rows that belong to at least one candidate pair."""

    def filter_rows(table: pa.Table) -> Iterator[pa.RecordBatch]:
        is_candidate = np.zeros(len(table), bool)
        for left, right in _generate_candidate_pairs(table, config):
            is_candidate[left] = is_candidate[right] = True
        yield from table.drop_columns("signature").filter(is_candidate).to_batches()

    rows = tiles.join(candidate_docs, "id").select(
        "tile", "band", "side", "id", "label", "signature"
    )
    return _map_tiles(rows, "signature", filter_rows, _TILE_DDL)


def _verify_candidate_pairs(
    tiles: DataFrame, candidate_docs: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return edges between labels ``a`` and ``b``, verified on full shingle sets, skipping already connected pairs."""

    def verify_pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        shingle_sets = [
            hashes
            for batch in split_batches(table.to_batches())
            for hashes in config.shingle_sets(batch["text"])
        ]
        labels = table["label"].to_pylist()
        parents = {}
        edges = []

        @lru_cache(maxsize=4)
        def get_raw_shingles(row: int) -> set:
            return config.shingles_of(_words(table["text"][row]))

        def find_root(label: int) -> int:
            while label in parents:
                parents[label] = parents.get(parents[label], parents[label])
                label = parents[label]
            return label

        for left, right in _generate_candidate_pairs(table, config):
            for left_row, right_row in zip(left.tolist(), right.tolist(), strict=True):
                left_root = find_root(labels[left_row])
                right_root = find_root(labels[right_row])
                is_new_match = left_root != right_root and config.linked(
                    shingle_sets[left_row], shingle_sets[right_row]
                )
                if is_new_match and config.confirmed(
                    get_raw_shingles(left_row), get_raw_shingles(right_row)
                ):
                    parents[right_root] = left_root
                    edges.append((labels[left_row], labels[right_row]))
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["a", "b"]
        )

    return _map_tiles(
        tiles.join(candidate_docs.select("id", "signature", "text"), "id"),
        "text",
        verify_pairs,
        "a long, b long",
    )


def _find_shared_buckets(distinct_docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return ``bucket``, ``band``, ``id`` and bucket ``size`` for each member of an LSH bucket of size two or more."""
    band_rows = config.band_rows
    entries = distinct_docs.selectExpr(
        "id", "signature", f"explode(sequence(0, {config.bands - 1})) AS band"
    ).selectExpr(
        f"xxhash64(band, substring(signature, band * {band_rows} + 1, {band_rows})) AS bucket",
        "band",
        "id",
    )
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    return entries.join(splittable(bucket_sizes), "bucket")


def _build_star_tiles(
    members: DataFrame, weights: DataFrame, tile_weight: int
) -> DataFrame:
    """Build tiles that compare one leader (left) with the documents whose most central neighbour it is (right)."""
    leaders = (
        members.join(weights, "id")
        .groupBy("bucket")
        .agg(F.expr("max((centrality, id)) AS leader"))
    )
    followers = (
        members.join(splittable(leaders), "bucket")
        .groupBy("id")
        .agg(F.expr("max(leader).id AS leader"))
        .where("id <> leader")
        .join(weights, "id")
    )
    block_counts = followers.groupBy("leader").agg(
        F.expr(f"bigint(ceil(sum(weight) / {tile_weight})) AS blocks")
    )
    block_expr = "pmod(xxhash64(id), blocks) AS block"
    right = followers.join(splittable(block_counts), "leader").selectExpr(
        "leader", block_expr, "id"
    )
    left = block_counts.selectExpr(
        "leader", "explode(sequence(0, blocks - 1)) AS block", "leader AS id"
    )
    return right.union(left).selectExpr(
        "xxhash64(leader, block) AS tile",
        f"{_ANY_BAND} AS band",
        f"IF(id = leader, {_LEFT}, {_RIGHT}) AS side",
        "id",
        "id AS label",
    )


def _prune_by_similarity_bound(
    unresolved: DataFrame,
    candidate_docs: DataFrame,
    config: MinHashConfig,
    checkpoint: Materializer,
) -> DataFrame:
    """Keep the bucket members whose Jaccard similarity upper bound reaches the threshold.

    ``own`` counts the shingles that appear in no other unresolved document, so the intersection is at most
    ``n_shingles - own``. The other document adds its unique shingles to the union, plus any more it needs
    to be as large as the bucket's smallest member.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = list(config.shingle_sets(batch["text"]))
            doc_ids = np.repeat(batch["id"].to_numpy(), list(map(len, shingle_sets)))
            yield pa.record_batch(
                {"id": doc_ids, "shingle": np.concatenate(shingle_sets).view(np.int64)}
            )

    texts = candidate_docs.select("id", "text").join(
        unresolved.select("id").distinct(), "id", "left_semi"
    )
    unique_counts = checkpoint(
        texts.mapInArrow(explode_shingles, "id long, shingle long")
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )
    members = unresolved.join(unique_counts, "id", "left").fillna({"own": 0})
    bucket_minimums = members.groupBy("bucket").agg(
        F.min("own").alias("least_own"), F.min("n_shingles").alias("least_size")
    )
    min_union_expr = "greatest(n_shingles + least_own, least_size + own)"
    eligible = members.join(splittable(bucket_minimums), "bucket").where(
        f"100 * (n_shingles - own) >= {config.percent} * {min_union_expr}"
    )
    # A document that misses the threshold even against one of equal size can only be the larger side of a match.
    is_distant = F.expr(
        f"100 * (n_shingles - own) < {config.percent} * (n_shingles + own)"
    )
    return checkpoint(eligible.withColumn("distant", is_distant))


def _bucket_tiles(labelled: DataFrame, tile_weight: int) -> DataFrame:
    """Build tiles that cover every pair in a bucket, except pairs within its ``major`` group.

    The major group is either the label with the largest total weight, whose members are already connected,
    or the ``distant`` members, no two of which can match. Other members go in the bucket's first
    ``minor_blocks`` blocks and the major group in the rest. Each minor block gets one tile with itself and
    one with each later block.
    """
    block_counts = (
        labelled.withColumn(
            "label", F.expr("explode(IF(distant, array(label, NULL), array(label)))")
        )
        .withColumn("counted", F.expr("IF(label IS NULL, 0, weight)"))
        .groupBy("bucket", "label")
        .agg(F.sum("weight").alias("weight"), F.sum("counted").alias("counted"))
        .groupBy("bucket")
        .agg(F.expr("max((weight, label)) AS major"), F.sum("counted").alias("total"))
        .where("total > major.weight")
        .selectExpr(
            "bucket",
            "major.label AS major",
            f"bigint(ceil((total - major.weight) / {tile_weight})) AS minor_blocks",
            f"bigint(ceil(major.weight / {tile_weight})) AS major_blocks",
        )
    )
    block_expr = "IF(in_major, minor_blocks + pmod(xxhash64(id), major_blocks), pmod(xxhash64(id), minor_blocks))"
    return (
        labelled.join(splittable(block_counts), "bucket")
        .withColumn("in_major", F.expr("coalesce(label = major, distant)"))
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, minor_blocks + IF(in_major, 0, major_blocks) - 1))"
            ),
        )
        .selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
            "band",
            f"CASE WHEN block < other THEN {_LEFT} WHEN block = other THEN {_BOTH} ELSE {_RIGHT} END AS side",
            "id",
            "label",
        )
    )


def _find_connected_components(
    texts: DataFrame, config: MinHashConfig, tile_weight: int
) -> DataFrame:
    with session_settings(texts.sparkSession, _ADAPTIVE_BROADCAST_CONF), scratch_tables(
        texts.sparkSession
    ) as checkpoint:
        signatures = checkpoint(
            _compute_signatures(texts, config)
            .groupBy("id")
            .agg(F.expr("max((copy, n_shingles, content, signature)) AS row"))
            .select("id", "row.*")
        )
        distinct_docs = checkpoint(
            signatures.where("n_shingles > 0")
            .groupBy("content")
            .agg(F.expr("min((id, copy, n_shingles, signature)) AS row"))
            .select("content", "row.*")
        )
        members = checkpoint(_find_shared_buckets(distinct_docs, config))
        centralities = members.groupBy("id").agg(F.sum("size").alias("centrality"))
        candidate_docs = checkpoint(
            texts.join(distinct_docs.join(centralities, "id"), ["id", "copy"])
            .dropDuplicates(["id", "copy"])
            .selectExpr(
                "id",
                "centrality",
                "n_shingles",
                f"n_shingles + {_ROW_WEIGHT} AS weight",
                "signature",
                "text",
            )
        )
        weights = candidate_docs.select("id", "centrality", "weight")
        star_edges = checkpoint(
            _verify_candidate_pairs(
                _build_star_tiles(members, weights, tile_weight), candidate_docs, config
            )
        )
        # Documents with the same label are already connected: a leader and the followers that matched it.
        labels = candidate_docs.join(
            star_edges.selectExpr("b AS id", "a AS leader"), "id", "left"
        )
        labelled = members.join(
            labels.selectExpr(
                "id", "n_shingles", "weight", "coalesce(leader, id) AS label"
            ),
            "id",
        )
        mixed_buckets = (
            labelled.groupBy("bucket")
            .agg(F.expr("min(label) <> max(label) AS mixed"))
            .where("mixed")
        )
        unresolved = checkpoint(
            labelled.join(splittable(mixed_buckets), "bucket", "left_semi")
        )
        eligible = _prune_by_similarity_bound(
            unresolved, candidate_docs, config, checkpoint
        )
        candidate_rows = _filter_candidate_rows(
            _bucket_tiles(eligible, tile_weight), candidate_docs, config
        )
        edges = star_edges.union(
            _verify_candidate_pairs(candidate_rows, candidate_docs, config)
        )
        components = connected_components(edges).selectExpr("node AS id", "component")
        content_components = distinct_docs.join(components, "id", "left").selectExpr(
            "content", "coalesce(component, id) AS component"
        )
        return materialize(
            signatures.join(content_components, "content", "left").selectExpr(
                "id", "copy", "n_shingles", "coalesce(component, id) AS component_id"
            )
        )


def _select_keyed_rows(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols
) -> DataFrame:
    keys = (
        named(id_col).cast("long").alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("copy"),
    )
    return docs.select(*keys, *extra_cols).where("id IS NOT NULL")


def find_near_duplicate_groups(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    tile_weight: int = 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest integer id in the connected component, and that document is kept.
    Words are split on ASCII whitespace, with A to Z lowercased. ``tile_weight`` is the approximate
    number of shingles on one side of a tile and does not affect the result.

    Null texts and texts without words have no shingles and match nothing. A text shorter than the shingle
    size forms a single shingle. The output has one row per id; for duplicate ids, the text with the largest
    hash is used. Rows with a null id are dropped, and empty input gives empty output. Long texts are hashed
    and verified without truncation. Other columns are ignored.
    """
    groups = _find_connected_components(
        _select_keyed_rows(
            docs, id_col, text_col, text_or_empty(text_col).alias("text")
        ),
        config,
        tile_weight,
    )
    return groups.select(
        F.col("id").alias(id_col),
        "n_shingles",
        "component_id",
        F.expr("id = component_id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    tile_weight: int = 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row, with all input columns, for each document that ``find_near_duplicate_groups`` keeps."""
    groups = _find_connected_components(
        _select_keyed_rows(
            docs, id_col, text_col, text_or_empty(text_col).alias("text")
        ),
        config,
        tile_weight,
    )
    keyed_rows = _select_keyed_rows(docs, id_col, text_col, F.struct("*").alias("row"))
    retained_rows = keyed_rows.join(
        groups.where("id = component_id").hint("merge"), ["id", "copy"], "left_semi"
    )
    return retained_rows.dropDuplicates(["id", "copy"]).select("row.*")
