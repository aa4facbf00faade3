"""Distributed count-min sketch (Cormode and Muthukrishnan, 2005), sized to the data and never collected.

One half of a 64-bit key selects a shard and the other half a slot, which maps to one counter in each
row of that shard. A partition updates few counters, so its sketch is shuffled in sparse form, as slots
and their counts. Each shard sums the partition sketches and returns to each partition the estimates
for its own slots. Estimates never fall below the true count and are consistent across partitions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadbay.runtime import register_module_by_value

register_module_by_value(__name__)

SKETCH_SCHEMA = "block int, shard int, slots binary, counts binary"
KEYS_PER_SHARD = 1_000_000
MAX_COUNT = 2**16 - 1

# One odd hash multiplier per row. With eight counters per slot, about 0.2% of keys that occur once are
# falsely reported as duplicates.
_ROW_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
_COUNTERS_PER_SLOT = 8


def build_partition_sketch(
    partition_id: int, keys: np.ndarray, n_shards: int
) -> pa.Table:
    """Build a sparse sketch of one partition's keys, with one row per shard they hash to."""
    slot_ids, counts = np.unique(_hash_to_slots(keys, n_shards), return_counts=True)
    shards, shard_starts = np.unique(slot_ids >> np.uint64(32), return_index=True)
    offsets = np.append(shard_starts, len(slot_ids))
    return pa.table(
        {
            "block": np.full(len(shards), partition_id, np.int32),
            "shard": shards.astype(np.int32),
            "slots": _pack_binary_array(slot_ids.astype(np.uint32), offsets),
            "counts": _pack_binary_array(
                np.minimum(counts, MAX_COUNT).astype(np.uint16), offsets
            ),
        }
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge partition sketches by shard and return the ``estimates`` for each ``block``."""
    return sketches.groupBy("shard").applyInArrow(
        _merge_shard, "block int, shard int, estimates binary"
    )


def look_up(keys: np.ndarray, n_shards: int, answers: pa.Table) -> np.ndarray:
    """Return the estimated count of each key a partition sketched, given its merged rows in ``answers``."""
    _, slot_indices = np.unique(_hash_to_slots(keys, n_shards), return_inverse=True)
    return _unpack_binary_array(answers.sort_by("shard")["estimates"], np.uint16)[
        slot_indices
    ]


def _merge_shard(sketches: pa.Table) -> pa.Table:
    slots = _unpack_binary_array(sketches["slots"], np.uint32).astype(np.uint64)
    counts = _unpack_binary_array(sketches["counts"], np.uint16)
    # Float counters stay exact well beyond MAX_COUNT and eventually saturate instead of overflowing.
    weights = counts.astype(np.float32)
    width = np.uint64(len(slots) * _COUNTERS_PER_SLOT)
    estimates = np.full(len(slots), MAX_COUNT, np.float32)
    for multiplier in _ROW_MULTIPLIERS:
        buckets = (
            ((slots * np.uint64(multiplier)) >> np.uint64(32)) * width >> np.uint64(32)
        ).astype(np.intp)
        counters = np.zeros(int(width), np.float32)
        np.add.at(counters, buckets, weights)
        np.minimum(estimates, counters[buckets], out=estimates)
    sizes = [len(blob.as_buffer()) // counts.itemsize for blob in sketches["counts"]]
    packed = _pack_binary_array(estimates.astype(np.uint16), np.cumsum([0, *sizes]))
    return sketches.select(["block", "shard"]).append_column("estimates", packed)


def _hash_to_slots(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Hash each key to an integer with the shard in its high 32 bits and the slot in its low 32 bits.

    Keys are mixed first to avoid skew, since keys selected as the minimum of many hashes have small high bits.
    """
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(_ROW_MULTIPLIERS[-1])
    shards = (keys >> np.uint64(32)) * np.uint64(n_shards) & np.uint64(
        0xFFFFFFFF00000000
    )
    return shards | (keys & np.uint64(0xFFFFFFFF))


def _pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _unpack_binary_array(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
