"""A distributed count-min sketch whose size scales with the corpus.

A sketch small enough to broadcast saturates after a few gigabytes of text and then reports every key as frequent,
so this one is sharded by key. Each block builds a sparse sketch of its own keys. An entry is a 32-bit address,
which selects one counter in each row of a shard, and the count to add to it. Each shard sums the blocks'
sketches and replies with the minimum counter for every address.

A hot key that appears in every block would send its shard one message per block. When there are too many blocks
for one task, intermediate aggregators (*relays*) each merge a subset of the sketches, query the shard with the
result, and forward the estimates to the original blocks.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.llm.arrays import to_binary_array, from_binary_array, unique_counts
from coppice.llm.blocks import (
    MESSAGE_SCHEMA,
    MESSAGE_ARROW_SCHEMA,
    Block,
    Blocks,
    build_messages,
)
from coppice.llm.frames import Columns, store

MAX_COUNT = 65_535

BLOCKS_PER_SHARD = 4
# Messages from this many senders add about 10 MB of overhead on top of their keys.
SENDERS_PER_TASK = 250_000
COUNTERS_PER_ADDRESS = 3
# Odd multipliers for multiply-shift hashing, one per row of counters.
ROW_HASHES = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)

SKETCH_SCHEMA = f"{MESSAGE_SCHEMA}, amounts binary"


@dataclass(frozen=True)
class CountMinSketch:
    """A frequency estimator for 64-bit hashes. It never underestimates, except that counts cap at ``MAX_COUNT``."""

    shards: int

    def of_block(self, block_id: int, keys: np.ndarray) -> Columns:
        """Build a block's sparse sketch: one message per shard, holding addresses and their counts (``amounts``)."""
        slots, counts = unique_counts(self._slots(keys))
        route = {"block": block_id, "shard": slots >> 32}
        packed_counts = build_messages(
            np.minimum(counts, MAX_COUNT).astype(np.uint16), **route
        )["parcel"]
        return {
            **build_messages(slots.astype(np.uint32), **route),
            "amounts": packed_counts,
        }

    def estimates(self, keys: np.ndarray, reply: np.ndarray) -> np.ndarray:
        """Return the estimated corpus-wide count for each key that a block passed to ``count_keys``."""
        return reply.view(np.uint16)[
            np.unique(self._slots(keys), return_inverse=True)[1]
        ]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Pack each key's shard into the upper 32 bits of an integer and its address into the lower 32 bits."""
        shift = np.uint64(32)
        shard = (keys >> shift) * np.uint64(self.shards) >> shift
        return (shard << shift | keys & np.uint64(0xFFFFFFFF)).view(np.int64)


def create_sketch(blocks: Blocks) -> CountMinSketch:
    """Create a sketch sized for about one key per word in the corpus."""
    return CountMinSketch(blocks.shard_count(BLOCKS_PER_SHARD))


def count_keys(
    blocks: Blocks, sketch: CountMinSketch, extract_keys: Callable[[Block], np.ndarray]
) -> DataFrame:
    """Sketch each block's keys, merge the sketches, and materialize the replies for ``CountMinSketch.estimates``."""
    sketches = blocks.visit(
        lambda block: sketch.of_block(block.number, extract_keys(block)), SKETCH_SCHEMA
    )
    return _compute_estimates(sketches, blocks.count)


def _compute_estimates(sketches: DataFrame, num_senders: int) -> DataFrame:
    """Return one message of estimates per message of addresses. Recursive calls treat each relay as a block."""
    if num_senders <= SENDERS_PER_TASK:
        return store(
            sketches.groupBy("shard").applyInArrow(_merge, MESSAGE_SCHEMA), "estimates"
        )
    num_relays = -(-num_senders // SENDERS_PER_TASK)
    salted = store(
        sketches.withColumn("relay", F.pmod(F.xxhash64("block"), F.lit(num_relays))),
        "sketches",
    )
    requests = salted.groupBy("relay", "shard")
    replies = _compute_estimates(
        requests.applyInArrow(_merge_sketches, SKETCH_SCHEMA), num_relays
    ).groupBy("block", "shard")
    return store(
        requests.cogroup(replies).applyInArrow(_relay_estimates, MESSAGE_SCHEMA),
        "estimates",
    )


def _merge_sketches(sketches: pa.Table) -> pa.Table:
    addresses, inverse = np.unique(
        from_binary_array(sketches["parcel"], np.uint32)[0], return_inverse=True
    )
    counts = np.minimum(
        np.bincount(inverse, from_binary_array(sketches["amounts"], np.uint16)[0]),
        MAX_COUNT,
    )
    return pa.table(
        {
            "block": sketches["relay"][:1],
            "shard": sketches["shard"][:1],
            "parcel": [addresses.tobytes()],
            "amounts": [counts.astype(np.uint16).tobytes()],
        }
    )


def _relay_estimates(sketches: pa.Table, answer: pa.Table) -> pa.Table:
    addresses, offsets = from_binary_array(sketches["parcel"], np.uint32)
    estimates = from_binary_array(answer["parcel"], np.uint16)[0]
    return _build_reply(
        sketches, estimates[np.unique(addresses, return_inverse=True)[1]], offsets
    )


def _merge(sketches: pa.Table) -> pa.Table:
    addresses, offsets = from_binary_array(sketches["parcel"], np.uint32)
    # Sums of 32-bit floats are exact far beyond MAX_COUNT and, unlike integers, never wrap around.
    counts = from_binary_array(sketches["amounts"], np.uint16)[0].astype(np.float32)
    index_bits = min((COUNTERS_PER_ADDRESS * len(addresses)).bit_length(), 32)
    min_counts = np.full(len(addresses), MAX_COUNT, np.float32)
    for multiplier in ROW_HASHES:
        buckets = addresses * np.uint32(multiplier) >> np.uint32(32 - index_bits)
        counters = np.zeros(1 << index_bits, np.float32)
        np.add.at(counters, buckets, counts)
        np.minimum(min_counts, counters[buckets], out=min_counts)
    return _build_reply(sketches, min_counts.astype(np.uint16), offsets)


def _build_reply(
    sketches: pa.Table, estimates: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    reply = [sketches["block"], sketches["shard"], to_binary_array(estimates, offsets)]
    return pa.table(reply, MESSAGE_ARROW_SCHEMA.names).cast(MESSAGE_ARROW_SCHEMA)
