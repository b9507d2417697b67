"""Persistent vector stores: cached term set embeddings and per-snapshot posting indexes.

Each encoder has its own directory within a store, so vectors from different encoders are never mixed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType

from jobmart.functions.times import Snapshot
from jobmart.operators.encoders import Encoder, get_encoder_id
from jobmart.operators.recommend import DISPLAY_COLUMNS, build_posting_index
from jobmart.operators.search.dense import VectorIndex
from jobmart.operators.snapshots import get_latest_snapshot, get_open_postings
from jobmart.runtime import create_local_df, materialize
from jobmart.schemas import INT, STRING, make_struct
from jobmart.sources import files
from jobmart.sources.state import StateTable

_VECTOR_SCHEMA = make_struct(
    terms=ArrayType(STRING), known_terms=INT, embedding=ArrayType(DoubleType())
)


@dataclass(frozen=True)
class CachedEncoder:
    """An encoder backed by a read-through cache at ``root``. Only cache misses are encoded.

    ``encoder_id`` names the encoder's cache directory; see ``get_encoder_id`` for the default.
    """

    encoder: Encoder
    root: str
    encoder_id: str | None = None

    def fingerprint(self) -> str:
        return self.encoder_id or get_encoder_id(self.encoder)

    def __call__(self, term_sets: DataFrame) -> DataFrame:
        spark = term_sets.sparkSession
        cache = StateTable(
            spark, f"{self.root}/{self.fingerprint()}", _VECTOR_SCHEMA, "terms"
        )
        missing_df = materialize(term_sets.join(cache.read(), "terms", "left_anti"))
        if not missing_df.isEmpty():
            encoded_df = self.encoder(missing_df).unionByName(
                create_local_df(spark, [], _VECTOR_SCHEMA), allowMissingColumns=True
            )
            cache.upsert(encoded_df.to(_VECTOR_SCHEMA))
        return term_sets.join(cache.read(), "terms")


class PostingIndexStore:
    """Stores an encoder's search index for each snapshot, including the postings' display columns."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        encoder: Encoder,
        encoder_id: str | None = None,
    ):
        self.spark, self.encoder = spark, encoder
        self.root = (
            f"{root.rstrip('/')}/{encoder_id or get_encoder_id(encoder)}/indexes"
        )

    def snapshots(self) -> list[Snapshot]:
        """List the snapshots that have a completed index, oldest first."""
        snapshot_keys = (
            marker.split("/")[-4:-2]
            for marker in files.matching(self.spark, f"{self.root}/*/*/*/_BUILT_*")
        )
        return sorted({Snapshot.from_text(*keys) for keys in snapshot_keys})

    def open(self, snapshot: Snapshot | None = None) -> VectorIndex:
        """Load the index of a snapshot (default: the latest stored). Raises ``LookupError`` if none exists."""
        snapshot = snapshot or max(self.snapshots(), default=None)
        if not (builds := snapshot and self._builds(snapshot)):
            raise LookupError(
                f"{self.root} has no index of {snapshot or 'any snapshot'}"
            )
        return VectorIndex.load(
            self.spark, f"{self._folder(snapshot)}/{builds[max(builds)]}"
        )

    def store(self, lake: DataFrame, snapshot: Snapshot | None = None) -> VectorIndex:
        """Return the index of a lake snapshot (default: the latest), building and saving it if needed.

        A snapshot is reindexed if a rerun changed its postings. A new index reuses the
        centroids of the latest stored index to avoid refitting.
        """
        snapshot = snapshot or get_latest_snapshot(lake)
        postings_df = get_open_postings(lake, *DISPLAY_COLUMNS, snapshot=snapshot)
        if snapshot is None:
            return build_posting_index(postings_df, self.encoder)
        (content_hash,) = postings_df.selectExpr(
            "hex(coalesce(bit_xor(xxhash64(to_json(struct(*)))), 0))"
        ).first()
        index_dir = f"{self._folder(snapshot)}/{content_hash}"
        builds = self._builds(snapshot)
        if content_hash not in builds.values():
            build_posting_index(
                postings_df, self.encoder, self.open() if self.snapshots() else None
            ).save(index_dir)
        if not builds or builds[max(builds)] != content_hash:
            files.touch(self.spark, f"{index_dir}/_BUILT_{len(builds)}")
        return VectorIndex.load(self.spark, index_dir)

    def _folder(self, snapshot: Snapshot) -> str:
        return f"{self.root}/{snapshot.day}/{snapshot.hour}"

    def _builds(self, snapshot: Snapshot) -> dict[int, str]:
        """Map a snapshot's build numbers to content hashes. Builds are numbered in the order they became current."""
        marker_parts = (
            path.split("/")
            for path in files.matching(
                self.spark, f"{self._folder(snapshot)}/*/_BUILT_*"
            )
        )
        return {
            int(marker.removeprefix("_BUILT_")): content_hash
            for *_, content_hash, marker in marker_parts
        }
