"""Build a Merkle tree manifest for a dataset, with an inclusion proof for every row.

Each row is a leaf. The leaves of a group, ordered by ID, form a subtree whose root is the group's
subroot. The subroots, ordered by group, form the top-level tree. A node's hash is the SHA-256 of
its children's digests concatenated as lowercase hex.

The trees are stored as one row per node, with a parent pointer and the sibling digests. A recursive CTE
follows the parent pointers from every leaf, appending the siblings to the proof and folding them into the
row's current hash. The row is verified if the result equals the root hash.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jobmart.llm.columns import named
from jobmart.llm.storage import scratch_tables
from jobmart.runtime import (
    collect_bounded,
    create_local_df,
    materialize,
    session_defaults,
    register_pickle_by_value,
    get_shuffle_partitions,
    splittable,
)
from jobmart.schemas import LONG, make_struct

register_pickle_by_value(__name__)

Materializer = Callable[[DataFrame], DataFrame]

# Node ID = first leaf ordinal * _LEVELS + level. All subroots are placed on the same level.
_LEVELS, _SUBROOT_LEVEL = 128, 64
# Salt the traversal join key with a bucket (lane) of this many leaves so upper nodes don't become hot keys.
_LEAVES_PER_LANE = 256

_NODE_COLUMNS = (
    "node",
    "parent",
    "level",
    "first_leaf",
    "last_leaf",
    "hash",
    "before",
    "after",
)
_TILE_OUTPUT_SCHEMA = pa.schema(
    {
        name: pa.binary() if name in ("hash", "before", "after") else pa.int64()
        for name in ("tree", "width", "position", *_NODE_COLUMNS)
    }
)

_TRAVERSAL_SPARK_CONF = {
    "spark.sql.cteRecursionRowLimit": "-1",
    # Spark coalesces all iterations of a recursive CTE into as many tasks as its anchor query has,
    # so the initial partitions must be small.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
_TRAVERSAL_SQL = """
    WITH RECURSIVE climb(climber, lane, node, steps, folded, siblings, subroot, root) AS (
        SELECT climber, lane, node, 0, folded, X'', binary(NULL), binary(NULL) FROM {start}
        UNION ALL
        SELECT climber, climb.lane, parent, steps + 1,
               IF(parent IS NULL, folded,
                  transform(folded, digest -> unhex(sha2(lower(hex(concat(before, digest, after))), 256)))),
               concat(siblings, before, after),
               coalesce(climb.subroot, stop.subroot),
               stop.root
        FROM climb JOIN {stops} stop ON stop.node = climb.node AND stop.lane = climb.lane
        WHERE steps < {steps}
    )
    SELECT * FROM climb WHERE node IS NULL OR steps = {steps}
"""


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle tree: ``leaves`` (``id``, ``ordinal``, ``node``, ``hash``) and ``nodes`` with parent pointers.

    Digests are binary. ``before`` and ``after`` hold the left and right sibling digests. The root's ``parent`` is null.
    """

    leaves: DataFrame
    nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        """Read a manifest that ``write_manifest`` wrote to ``path``."""
        return cls(
            spark.read.parquet(f"{path}/leaves"), spark.read.parquet(f"{path}/nodes")
        )

    def root(self) -> str | None:
        """Return the root hash as a hex string, or ``None`` if the dataset is empty."""
        root_row = self.nodes.where("parent IS NULL").first()
        return root_row["hash"].hex() if root_row else None


def leaf_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of ``columns``, encoding each as ``<byte length>:<string value>``, or ``-`` if null."""
    values = [named(name).cast("string") for name in columns]
    prefixed_values = (
        (F.coalesce(F.concat(F.octet_length(value), F.lit(":")), F.lit("-")), value)
        for value in values
    )
    return F.unhex(
        F.sha2(
            F.concat_ws("", *(part for pair in prefixed_values for part in pair)), 256
        )
    )


def _add_ordinals(
    rows: DataFrame, sort_cols: Sequence[str], materializer: Materializer
) -> DataFrame:
    """Add a global row number, ``ordinal``, using a range-partitioned sort and prefix sums of the partition sizes."""
    spark = rows.sparkSession
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = materializer(
        sorted_df.withColumns(
            {"part": F.spark_partition_id(), "mark": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        collect_bounded(
            indexed_df.groupBy("part").agg(F.min("mark"), F.count("*")),
            get_shuffle_partitions(spark),
        )
    )
    start_ordinals = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=0
    )
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(
            partition_stats, start_ordinals, strict=False
        )
    ]
    with_offsets_df = indexed_df.join(
        F.broadcast(
            create_local_df(spark, offsets, make_struct(part=LONG, shift=LONG))
        ),
        "part",
    )
    return with_offsets_df.select(*rows.columns, F.expr("mark + shift AS ordinal"))


def _build_tile_rows(
    tile: dict, level: int, num_levels: int, fanout: int
) -> Iterator[tuple]:
    """Yield a tile's node rows for up to ``num_levels`` levels, followed by its root, which has no parent yet."""
    tree = tile["tree"]
    width = tile["width"]
    position = tile["position"]
    nodes = [
        (node["first_leaf"], node["last_leaf"], node["hash"]) for node in tile["nodes"]
    ]
    for _ in range(num_levels):
        if width == 1:
            break
        width = -(-width // fanout)
        position = position // fanout
        parents = []
        parent_level = max(level + 1, _SUBROOT_LEVEL) if width == 1 else level + 1
        for children in batched(nodes, fanout):
            digests = b"".join(digest for _, _, digest in children)
            parent_id = children[0][0] * _LEVELS + parent_level
            parents.append(
                (
                    children[0][0],
                    children[-1][1],
                    sha256(digests.hex().encode()).digest(),
                )
            )
            for index, (first_leaf, last_leaf, digest) in enumerate(children):
                siblings = digests[: 32 * index], digests[32 * (index + 1) :]
                yield None, None, None, first_leaf * _LEVELS + level, parent_id, level, first_leaf, last_leaf, digest, *siblings
        nodes, level = parents, parent_level
    ((first_leaf, last_leaf, digest),) = nodes
    yield tree, width, position, first_leaf * _LEVELS + level, None, level, first_leaf, last_leaf, digest, b"", b""


def _build_trees(
    frontier_df: DataFrame,
    level: int,
    fanout: int,
    max_tile_nodes: int,
    materializer: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Build trees bottom-up from their nodes at ``level``. Return the non-root nodes and the roots.

    Each input node has its ``tree``, that tree's ``width`` at this level and its ``position`` in the level. Each
    shuffle groups nodes into aligned tiles of at most ``max_tile_nodes`` and builds the full subtree over each tile.
    """
    levels_per_tile = max(
        depth
        for depth in range(1, _SUBROOT_LEVEL)
        if depth == 1 or fanout**depth <= max_tile_nodes
    )
    iteration_dfs = []
    while not iteration_dfs or not frontier_df.isEmpty():

        def build_subtrees(
            batches: Iterator[pa.RecordBatch], level: int = level
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            for batch in batches:
                for row_index in range(len(batch)):
                    buffer += _build_tile_rows(
                        batch.slice(row_index, 1).to_pylist()[0],
                        level,
                        levels_per_tile,
                        fanout,
                    )
                    if len(buffer) >= max_tile_nodes or row_index == len(batch) - 1:
                        yield pa.record_batch(
                            list(map(list, zip(*buffer, strict=True))),
                            schema=_TILE_OUTPUT_SCHEMA,
                        )
                        buffer = []

        tiles_df = frontier_df.groupBy(
            "tree", "width", F.expr(f"position DIV {fanout**levels_per_tile} AS tile")
        ).agg(
            F.min("position").alias("position"),
            F.expr("sort_array(collect_list((first_leaf, last_leaf, hash))) AS nodes"),
        )
        iteration_dfs.append(
            materializer(
                tiles_df.mapInArrow(
                    build_subtrees, from_arrow_schema(_TILE_OUTPUT_SCHEMA)
                )
            )
        )
        frontier_df, level = (
            iteration_dfs[-1].where("width > 1"),
            level + levels_per_tile,
        )
    nodes_df = reduce(DataFrame.union, iteration_dfs)
    return nodes_df.where("parent IS NOT NULL"), nodes_df.where("width = 1")


def write_manifest(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    id_col: str = "doc_id",
    group_col: str | None = None,
    fanout: int = 2,
    max_tile_nodes: int = 1_024,
) -> Manifest:
    """Hash ``columns`` for every row and write the Merkle tree to ``path``, which must be a new directory.

    Every ``fanout`` consecutive nodes share a parent, and any remainder, even a single node, also gets one.
    A group's only leaf is its subroot, and a sole subroot is the root. ``max_tile_nodes`` limits how many
    nodes are processed together, regardless of group size, and does not affect the result.

    Null groups and IDs sort first. Rows with the same ID, including exact duplicates, become separate leaves
    ordered by hash. Null and empty values hash differently, and long values are not truncated. Empty input
    produces no leaves and no root. Other columns are ignored.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    group_key = named(group_col) if group_col else F.lit(0)
    with scratch_tables(rows.sparkSession) as materializer:
        hashed_df = materializer(
            rows.select(
                group_key.alias("grove"),
                named(id_col).alias("id"),
                leaf_hash(columns).alias("hash"),
            )
        )
        numbered_df = _add_ordinals(hashed_df, ["grove", "id", "hash"], materializer)
        trees_df = numbered_df.groupBy(F.col("grove").alias("name")).agg(
            F.min("ordinal").alias("tree"), F.count("*").alias("width")
        )
        node_id_expr = (
            f"ordinal * {_LEVELS} + IF(width = 1, {_SUBROOT_LEVEL}, 0) AS node"
        )
        with_tree_df = numbered_df.join(splittable(trees_df), F.expr("grove <=> name"))
        with_tree_df.selectExpr(
            "id", "ordinal", node_id_expr, "hash", "tree", "width"
        ).write.parquet(f"{path}/leaves")

        leaves_df = rows.sparkSession.read.parquet(f"{path}/leaves").selectExpr(
            "tree",
            "width",
            "ordinal - tree AS position",
            "ordinal AS first_leaf",
            "ordinal AS last_leaf",
            "hash",
        )
        lower_nodes_df, group_roots_df = _build_trees(
            leaves_df, 0, fanout, max_tile_nodes, materializer
        )
        subroots_df = _add_ordinals(
            group_roots_df.select("first_leaf", "last_leaf", "hash"),
            ["first_leaf"],
            materializer,
        ).selectExpr(
            "*",
            "0L AS tree",
            f"{group_roots_df.count()}L AS width",
            "ordinal AS position",
        )
        upper_nodes_df, root_df = _build_trees(
            subroots_df, _SUBROOT_LEVEL, fanout, max_tile_nodes, materializer
        )
        lower_nodes_df.union(upper_nodes_df).union(root_df).select(
            *_NODE_COLUMNS
        ).write.parquet(f"{path}/nodes")
    return Manifest.read(rows.sparkSession, path)


def _traverse_to_root(
    start_df: DataFrame, nodes_df: DataFrame, max_steps: int, materializer: Materializer
) -> DataFrame:
    """Follow parent pointers from each start row's ``node`` for ``max_steps`` steps, or until past the root."""
    salted_nodes_df = materializer(
        nodes_df.selectExpr(
            "node",
            f"explode(sequence(first_leaf DIV {_LEAVES_PER_LANE}, last_leaf DIV {_LEAVES_PER_LANE})) AS lane",
            "parent",
            "before",
            "after",
            f"IF(level = {_SUBROOT_LEVEL}, hash, NULL) AS subroot",
            "IF(parent IS NULL, hash, NULL) AS root",
        )
    )
    with session_defaults(start_df.sparkSession, _TRAVERSAL_SPARK_CONF):
        return materializer(
            start_df.sparkSession.sql(
                _TRAVERSAL_SQL, start=start_df, stops=salted_nodes_df, steps=max_steps
            )
        )


def _attach_current_hashes(leaves_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Add the current hash for each leaf's ID as ``claimed``: the stored hash if a row matches it, else the minimum."""
    distinct_hashes_df = current_df.distinct().toDF("intact_id", "intact")
    min_hashes_df = (
        current_df.groupBy("id").agg(F.min("hash")).toDF("least_id", "least")
    )
    return (
        leaves_df.join(
            splittable(distinct_hashes_df),
            F.expr("id <=> intact_id AND hash = intact"),
            "left",
        )
        .join(splittable(min_hashes_df), F.expr("id <=> least_id"), "left")
        .selectExpr(
            "id", "ordinal", "node", "hash", "coalesce(intact, least) AS claimed"
        )
    )


def verify_rows(
    rows: DataFrame,
    manifest: Manifest,
    columns: Sequence[str],
    id_col: str = "doc_id",
    solo_steps: int = 4,
) -> DataFrame:
    """Verify every leaf in a manifest against the current row with the same ID.

    Returns the ID, the stored ``leaf``, ``subroot`` and ``root`` hashes, the ``proof`` (sibling digests from leaf
    to root, left to right), the ``folded_root`` recomputed from the row's current ``columns`` and the proof, and
    ``verified``, which is true if the recomputed root equals the stored root. Digests are lowercase hex.

    Each leaf is traversed individually for the first ``solo_steps`` levels. Leaves that reach the same node
    share the rest of their proof, so they are then grouped into one row: each hash is still folded at every
    level, but siblings are stored once per group. ``solo_steps`` does not affect the result.

    If several rows share a leaf's ID (including a null ID), one matching row is enough. A leaf whose ID no
    longer exists has a null ``folded_root`` and fails verification. Rows absent from the manifest are not
    reported, so an empty manifest gives an empty result. Other columns are ignored.
    """
    with scratch_tables(rows.sparkSession) as materializer:
        current_df = materializer(
            rows.select(named(id_col).alias("id"), leaf_hash(columns).alias("hash"))
        )
        leaf_hashes_df = materializer(
            _attach_current_hashes(manifest.leaves, current_df)
        )
        leaf_start_df = leaf_hashes_df.selectExpr(
            "ordinal AS climber",
            f"ordinal DIV {_LEAVES_PER_LANE} AS lane",
            "node",
            "array(claimed) AS folded",
        )
        is_top_tree = F.col("level") >= _SUBROOT_LEVEL
        is_near_leaf = F.col("level") < solo_steps
        leaf_paths_df = _traverse_to_root(
            leaf_start_df,
            manifest.nodes.where(is_near_leaf | is_top_tree),
            solo_steps,
            materializer,
        )
        leaf_groups_df = materializer(
            leaf_paths_df.join(
                leaf_hashes_df.selectExpr("ordinal AS climber", "id", "hash"), "climber"
            )
            .groupBy("node", "lane")
            .agg(
                F.min("climber").alias("climber"),
                F.expr(
                    "collect_list((id, hash, folded[0] AS digest, siblings, subroot, root)) AS members"
                ),
            )
        )
        group_start_df = leaf_groups_df.selectExpr(
            "climber", "lane", "node", "members.digest AS folded"
        )
        group_paths_df = _traverse_to_root(
            group_start_df,
            manifest.nodes.where(~is_near_leaf | is_top_tree),
            _LEVELS,
            materializer,
        )
        exploded_df = group_paths_df.join(
            leaf_groups_df.select("climber", "members"), "climber"
        ).selectExpr(
            "folded",
            "siblings",
            "subroot",
            "root",
            "posexplode(members) AS (place, member)",
        )
        digest_exprs = {
            "leaf": "member.hash",
            "subroot": "coalesce(member.subroot, subroot)",
            "root": "coalesce(member.root, root)",
            "proof": "concat(member.siblings, siblings)",
            "folded_root": "folded[place]",
        }
        proofs_df = materialize(
            exploded_df.selectExpr(
                "member.id", *(f"{sql} AS {name}" for name, sql in digest_exprs.items())
            )
        )
    hex_cols = {name: F.lower(F.hex(name)) for name in digest_exprs}
    hex_cols["proof"] = F.regexp_extract_all(hex_cols["proof"], F.lit(".{64}"), 0)
    is_verified = F.expr("folded_root <=> root AS verified")
    return proofs_df.select(
        F.col("id").alias(id_col),
        *(column.alias(name) for name, column in hex_cols.items()),
        is_verified,
    )


def find_differences(
    rows: DataFrame, manifest: Manifest, columns: Sequence[str], id_col: str = "doc_id"
) -> DataFrame:
    """Return the IDs whose rows differ from a manifest. The result is empty if and only if the dataset matches.

    Inclusion proofs show that every leaf still exists but cannot detect inserted rows, so this matches leaves
    and rows one-to-one. For each ID, ``missing`` counts unmatched leaves and ``unlisted`` counts unmatched rows.
    ``change`` is ``removed``, ``added`` or, if both counts are nonzero, ``altered``. Only digests are shuffled.

    An extra copy of an existing row counts as added. Null is treated like any other ID. With an empty manifest
    all rows are reported as added, and with empty input all leaves as removed. Other columns are ignored.
    """
    current_df = rows.select(
        named(id_col).alias("id"),
        leaf_hash(columns).alias("hash"),
        F.lit(1).alias("surplus"),
    )
    change_type = F.expr(
        "CASE WHEN missing = 0 THEN 'added' WHEN unlisted = 0 THEN 'removed' ELSE 'altered' END"
    )
    return (
        current_df.union(manifest.leaves.select("id", "hash", F.lit(-1)))
        .groupBy("id", "hash")
        .agg(F.sum("surplus").alias("surplus"))
        .where("surplus <> 0")
        .groupBy("id")
        .agg(
            F.expr("sum(greatest(-surplus, 0)) AS missing"),
            F.expr("sum(greatest(surplus, 0)) AS unlisted"),
        )
        .select(
            F.col("id").alias(id_col),
            change_type.alias("change"),
            "missing",
            "unlisted",
        )
    )
