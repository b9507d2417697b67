"""Distributed duplicate key detection across a large number of blocks, with bounded fan-out.

An all-to-all exchange between blocks and key range owners would make the message count quadratic in corpus size,
so keys are routed through a butterfly network instead. At each level, a node merges the sorted keys from its senders
and range-partitions them across as many receivers, until all occurrences of a key reach one node. Responses follow
the reverse path, with one duplicate flag bit per key. Each node processes about as many keys as one block holds, and
receives each key at most once per sender.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobmart.llm.batches import lengths_to_offsets, find_run_offsets
from jobmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Each level adds a shuffle, so use few levels: one handles up to 8,192 blocks, two up to 67 million.
MAX_FAN_OUT = 8_192

# ``note`` is opaque metadata that is returned to the sending block with the response to its message.
MESSAGE_DDL = (
    "sender long, node long, count long, note binary, keys binary, again binary"
)
_RESPONSE_DDL = "sender long, node long, count long, note binary, repeated binary"


class KeyCodec(NamedTuple):
    """Functions that serialize, deserialize, sort and evenly range-partition one type of key."""

    pack: Callable[[np.ndarray], bytes]
    unpack: Callable[[bytes], np.ndarray]
    order: Callable[[np.ndarray], np.ndarray]
    range_of: Callable[[np.ndarray, int], np.ndarray]


def concat_bitmaps(rows: pa.Table, column: str) -> np.ndarray:
    """Unpack a bitmap column of messages or responses and concatenate it into one boolean array."""
    bitmaps_with_counts = zip(
        rows[column].to_pylist(), rows["count"].to_pylist(), strict=True
    )
    bit_arrays = (
        np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count)
        for bitmap, count in bitmaps_with_counts
    )
    return np.concatenate([np.zeros(0, np.uint8), *bit_arrays]).view(bool)


@dataclass(frozen=True)
class Butterfly:
    """A butterfly network with ``fan_out ** levels`` nodes per level. Blocks and nodes share the same numbering."""

    fan_out: int
    levels: int

    @classmethod
    def between(cls, blocks: int) -> "Butterfly":
        levels = max(math.ceil(math.log(blocks, MAX_FAN_OUT)), 1)
        return cls(math.ceil(blocks ** (1 / levels)), levels)

    @property
    def nodes(self) -> int:
        return self.fan_out**self.levels

    def messages(
        self,
        kind: KeyCodec,
        sender: int,
        keys: np.ndarray,
        again: np.ndarray,
        metadata: np.ndarray | None = None,
        level: int = 0,
    ) -> pa.Table:
        """Partition a sender's sorted distinct keys into one message per receiver. ``again`` flags known duplicates."""
        stride = self.fan_out ** (self.levels - 1 - level)
        receivers = kind.range_of(keys, self.nodes) // stride * stride + sender % stride
        offsets = find_run_offsets(receivers)
        slices = list(map(slice, offsets[:-1], offsets[1:]))
        return pa.table(
            {
                "sender": np.full(len(slices), sender),
                "node": receivers[offsets[:-1]],
                "count": np.diff(offsets),
                "note": pa.array(
                    [
                        b"" if metadata is None else metadata[key_slice].tobytes()
                        for key_slice in slices
                    ],
                    pa.binary(),
                ),
                "keys": pa.array(
                    [kind.pack(keys[key_slice]) for key_slice in slices], pa.binary()
                ),
                "again": pa.array(
                    [np.packbits(again[key_slice]).tobytes() for key_slice in slices],
                    pa.binary(),
                ),
            }
        )

    def forward(self, kind: KeyCodec, received: pa.Table, level: int) -> pa.Table:
        """Merge the messages a node received and build its messages for the next level."""
        keys, is_duplicate, _ = _merged(kind, received)
        return self.messages(
            kind, received["node"][0].as_py(), keys, is_duplicate, level=level
        )

    @staticmethod
    def answer(
        kind: KeyCodec, received: pa.Table, next_level_responses: pa.Table | None = None
    ) -> pa.Table:
        """Build a node's responses, using its own duplicate flags at the last level and the next level's otherwise."""
        _, is_duplicate, inverse_indices = _merged(kind, received)
        is_global_duplicate = (
            is_duplicate
            if next_level_responses is None
            else concat_bitmaps(next_level_responses.sort_by("node"), "repeated")
        )
        flags_per_message = np.split(
            is_global_duplicate[inverse_indices],
            lengths_to_offsets(received["count"])[1:-1],
        )
        bitmaps = pa.array(
            [np.packbits(flags).tobytes() for flags in flags_per_message], pa.binary()
        )
        return received.select(["sender", "node", "count", "note"]).append_column(
            "repeated", bitmaps
        )

    def verdicts(
        self, kind: KeyCodec, messages_df: DataFrame, level: int = 1
    ) -> DataFrame:
        """Return one response per message, with its keys replaced by a ``repeated`` bitmap of global duplicates."""

        def group_by_node():
            # Re-alias the columns on each use. The plans remain equivalent, so Spark reuses a single shuffle.
            return messages_df.toDF(*messages_df.columns).groupBy("node")

        if level == self.levels:
            return group_by_node().applyInArrow(
                lambda received: self.answer(kind, received), _RESPONSE_DDL
            )
        forwarded_df = group_by_node().applyInArrow(
            lambda received: self.forward(kind, received, level), MESSAGE_DDL
        )
        responses_by_sender = self.verdicts(kind, forwarded_df, level + 1).groupBy(
            "sender"
        )
        return (
            group_by_node()
            .cogroup(responses_by_sender)
            .applyInArrow(
                lambda received, responses: self.answer(kind, received, responses),
                _RESPONSE_DDL,
            )
        )


def _merged(
    kind: KeyCodec, received: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the messages' sorted distinct keys, their duplicate flags and the inverse index of each received key."""
    keys = np.concatenate(
        [kind.unpack(packed) for packed in received["keys"].to_pylist()]
    )
    sort_order = kind.order(keys)
    offsets = find_run_offsets(keys[sort_order])
    first_indices = sort_order[offsets[:-1]]
    counts = np.diff(offsets)
    inverse_indices = np.empty(len(keys), np.int64)
    inverse_indices[sort_order] = np.repeat(np.arange(len(counts)), counts)
    return (
        keys[first_indices],
        (counts > 1) | concat_bitmaps(received, "again")[first_indices],
        inverse_indices,
    )
