"""Sharding with fixed virtual slots and a small, versioned slot-to-shard map.

Each record's text is hashed to one of a few thousand slots, so identical texts share a shard. Slot sizes are
aggregated on the cluster, and only those totals are needed to balance the shards. When the corpus grows or the
shard count changes, the map is rebalanced: a few slots are reassigned, and all other records stay in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from loadbay.llm.documents import column, text_bytes
from loadbay.operators.ordering import add_running_totals
from loadbay.operators.snapshots import materialize, create_metrics_df
from loadbay.runtime import Location, join_path

_SLOT_MAP_SCHEMA = (
    "n_shards int, shards array<int>, slot_bytes array<long>, spread_groups array<long>"
)
_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """The shard assigned to each slot (``shards``) and the slot sizes used for the assignment (``slot_bytes``).

    ``spread_groups`` holds the hashes of texts with too many duplicates to fit in a balanced shard.
    Their records are salted with the document id.
    """

    version: int
    n_shards: int
    shards: tuple[int, ...]
    slot_bytes: tuple[int, ...]
    spread_groups: tuple[int, ...] = ()

    @classmethod
    def load(
        cls, spark: SparkSession, folder: Location, version: int | None = None
    ) -> SlotMap:
        """Load a version written by ``save``, defaulting to the latest."""
        versions_df = spark.read.schema(f"{_SLOT_MAP_SCHEMA}, version int").parquet(
            str(folder)
        )
        matching_df = (
            versions_df
            if version is None
            else versions_df.where(col("version") == version)
        )
        row = matching_df.orderBy(desc("version")).first()
        if row is None:
            raise LookupError(f"{folder} holds no such slot map")
        array_fields = (
            tuple(row[name]) for name in ("shards", "slot_bytes", "spread_groups")
        )
        return cls(row.version, row.n_shards, *array_fields)

    def save(self, spark: SparkSession, folder: Location) -> None:
        """Write this version to the folder. Versions are never overwritten, so one of two concurrent updates fails."""
        create_metrics_df(spark, [vars(self)], _SLOT_MAP_SCHEMA).write.parquet(
            join_path(folder, f"version={self.version}")
        )

    @property
    def shard_bytes(self) -> np.ndarray:
        return _compute_shard_loads(
            np.array(self.shards), np.array(self.slot_bytes), self.n_shards
        )

    def slot_of(self, group: Column, doc_id: Column) -> Column:
        """Return a record's virtual slot from its text hash, salting skewed groups with the document id."""
        slot_hash = when(
            group.isin(*self.spread_groups), xxhash64(group, doc_id)
        ).otherwise(group)
        return pmod(slot_hash, lit(len(self.shards))).cast("int")

    def shard_of(self, slot: Column) -> Column:
        """Look up the shard of a virtual slot. The map is embedded in the plan as a literal to avoid a join."""
        return get(from_json(lit(str(list(self.shards))), "array<int>"), slot)

    def place(self, sizes_df: DataFrame) -> DataFrame:
        """Add ``virtual_slot``, ``shard`` and ``position`` to the output of ``compute_document_sizes``.

        Positions within a shard are contiguous from 0, ordered by slot and then by id. They are computed over
        ordered slices, so no task holds an entire shard or slot.
        """
        assigned_df = (
            sizes_df.withColumn(
                "virtual_slot", self.slot_of(col("group"), col("doc_id"))
            )
            .withColumn("shard", self.shard_of(col("virtual_slot")))
            .withColumns(
                {"_order": struct("virtual_slot", "doc_id", "group"), "_one": lit(1)}
            )
        )
        ranked_df = add_running_totals(assigned_df, ["shard"], "_order", "_one")
        return ranked_df.select(
            *sizes_df.columns,
            "virtual_slot",
            "shard",
            col("weight_below").alias("position"),
        )

    def rebalanced(
        self, sizes_df: DataFrame, n_shards: int | None = None, tolerance: float = 0.02
    ) -> SlotMap:
        """Return the next map version for the current ``compute_document_sizes`` output and optional new shard count.

        Slots move only until every shard is within ``tolerance`` of the mean shard size, or as close as whole
        slots allow. If large groups of duplicates prevent that, those groups are salted.
        """
        n_shards = self.n_shards if n_shards is None else n_shards
        if not 0 < n_shards <= len(self.shards) or tolerance <= 0:
            raise ValueError(
                "every shard needs a slot, and the tolerance must be positive"
            )
        new_map = self._edited(sizes_df, n_shards, tolerance)
        tolerance_bytes = tolerance * new_map.shard_bytes.mean()
        if (
            np.abs(new_map.shard_bytes - new_map.shard_bytes.mean()).max()
            <= tolerance_bytes
        ):
            return new_map
        # Each skewed group exceeds tolerance_bytes, so fewer than n_shards / tolerance are collected.
        groups_df = sizes_df.groupBy("group").agg(
            F.sum("size").alias("size"), count("*").alias("n")
        )
        skewed_groups = {
            group
            for (group,) in groups_df.where(f"n > 1 AND size > {tolerance_bytes}")
            .select("group")
            .collect()
        }
        if skewed_groups <= set(self.spread_groups):
            return new_map
        salted_map = replace(
            self, spread_groups=tuple(sorted(skewed_groups.union(self.spread_groups)))
        )
        return salted_map._edited(sizes_df, n_shards, tolerance)

    def moves_since(self, old_map: SlotMap) -> list[tuple[int, int, int]]:
        """Return ``(slot, old_shard, new_shard)`` for each slot reassigned since ``old_map``."""
        return [
            (slot, old, new)
            for slot, (old, new) in enumerate(zip(old_map.shards, self.shards))
            if old != new
        ]

    def _edited(self, sizes_df: DataFrame, n_shards: int, tolerance: float) -> SlotMap:
        sizes = np.zeros(len(self.shards), np.int64)
        for slot, size in (
            sizes_df.groupBy(self.slot_of(col("group"), col("doc_id")))
            .sum("size")
            .collect()
        ):
            sizes[slot] = size
        shards = rebalance_slots(self.shards, sizes, n_shards, tolerance)
        return SlotMap(
            self.version + 1,
            n_shards,
            tuple(shards.tolist()),
            tuple(sizes.tolist()),
            self.spread_groups,
        )


def compute_document_sizes(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **extra_columns: Column,
) -> DataFrame:
    """Scan the texts once and materialize each row's ``doc_id``, ``size``, ``group`` and ``extra_columns``.

    The size is the UTF-8 byte length plus one for the separator, so a null or empty text has size 1. Texts are
    never split. All rows are kept, including duplicates and rows with a null id. Other columns are ignored.
    """
    text = text_bytes(column(text_column))
    column_exprs = {
        "doc_id": column(id_column).cast("long"),
        "size": octet_length(text).cast("long") + 1,
        "group": xxhash64(text),
        **extra_columns,
    }
    return materialize(
        documents.select(*(expr.alias(name) for name, expr in column_exprs.items()))
    )


def plan_shards(
    sizes_df: DataFrame, n_shards: int, n_slots: int = 4096, tolerance: float = 0.02
) -> SlotMap:
    """Build version 1 of the slot map from the output of ``compute_document_sizes``.

    ``n_slots`` cannot change later, so allow hundreds per shard. Slots of equal size are assigned in slot order,
    so the map is deterministic. For empty input, each shard gets an equal number of slots.
    """
    return SlotMap(0, n_shards, (_UNASSIGNED,) * n_slots, (0,) * n_slots).rebalanced(
        sizes_df, n_shards, tolerance
    )


@dataclass(frozen=True)
class StoredShards:
    """A sharded dataset (``rows``) and the slot map it was written with (``written_by``).

    A newer map version can be used immediately, without rewriting the data. Reads are pruned to the partitions
    that contain a requested slot, and files are sorted by slot so that Parquet skips the pages of other slots.
    """

    rows: DataFrame
    written_by: SlotMap
    id_column: str = "doc_id"
    text_column: str = "text"

    def shard(self, shard_id: int, new_map: SlotMap | None = None) -> DataFrame:
        """Return the documents of one shard, as written or as assigned by ``new_map``."""
        new_map = new_map or self.written_by
        slots = {slot for slot, shard in enumerate(new_map.shards) if shard == shard_id}
        return self._placed_anew(self._in_slots(slots, new_map), new_map).where(
            col("shard") == shard_id
        )

    def moving(self, new_map: SlotMap) -> DataFrame:
        """Return the documents that ``new_map`` assigns to a different shard, with their new ``shard``."""
        candidates_df = self._in_slots(
            {slot for slot, _, _ in new_map.moves_since(self.written_by)}, new_map
        )
        new_shard = new_map.shard_of(
            _document_slot_expr(new_map, self.id_column, self.text_column)
        )
        return self._placed_anew(
            candidates_df.where(col("shard") != new_shard), new_map
        )

    def _in_slots(self, slots: set[int], new_map: SlotMap) -> DataFrame:
        """Filter to ``slots`` plus the slots of newly salted groups, whose rows may move to any shard."""
        shards = self.written_by.shards
        salted_groups = set(self.written_by.spread_groups)
        if len(new_map.shards) != len(shards) or not salted_groups <= set(
            new_map.spread_groups
        ):
            raise ValueError(
                "the map is no later version of the one that the shards were written by"
            )
        slots = slots | {
            group % len(shards) for group in set(new_map.spread_groups) - salted_groups
        }
        return self.rows.where(
            _build_in_predicate("shard", {shards[slot] for slot in slots})
        ).where(_build_in_predicate("virtual_slot", slots))

    def _placed_anew(self, df: DataFrame, new_map: SlotMap) -> DataFrame:
        return _with_shard_assignment(df, new_map, self.id_column, self.text_column)


def write_shards(
    documents: DataFrame,
    slot_map: SlotMap,
    folder: Location,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> StoredShards:
    """Write the documents with all their columns to a new folder, partitioned as ``shard=<n>``.

    Large shards are written by multiple tasks. Existing ``shard`` or ``virtual_slot`` columns are overwritten.
    Empty input produces empty shards.
    """
    assigned_df = _with_shard_assignment(documents, slot_map, id_column, text_column)
    sorted_df = assigned_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "virtual_slot"
    )
    sorted_df.write.partitionBy("shard").parquet(str(folder))
    written_df = documents.sparkSession.read.schema(assigned_df.schema).parquet(
        str(folder)
    )
    return StoredShards(written_df, slot_map, id_column, text_column)


def rebalance_slots(
    assignments: Sequence[int], sizes: np.ndarray, n_shards: int, tolerance: float
) -> np.ndarray:
    """Place unassigned slots on the least-loaded shards, largest first, then move slots to balance the load."""
    shards = np.where(np.array(assignments) < n_shards, assignments, _UNASSIGNED)
    loads = _compute_shard_loads(shards, sizes, n_shards)
    counts = _compute_shard_loads(shards, np.ones_like(sizes), n_shards)
    for slot in sorted(
        np.flatnonzero(shards == _UNASSIGNED), key=lambda slot: -sizes[slot]
    ):
        # Assign empty slots by slot count so that future records are distributed evenly.
        shard = shards[slot] = (loads if sizes[slot] else counts).argmin()
        loads[shard] += sizes[slot]
        counts[shard] += 1

    tolerance_bytes = tolerance * loads.mean()
    is_exhausted = np.zeros(n_shards, bool)
    while np.abs(loads - loads.mean()).max() > tolerance_bytes:
        source_shard = np.where(is_exhausted, -1, loads).argmax()
        target_shard = loads.argmin()
        load_gap = loads[source_shard] - loads[target_shard]
        if load_gap <= tolerance_bytes:
            break
        movable_slots = np.flatnonzero(
            (shards == source_shard) & (sizes > 0) & (sizes < load_gap)
        )
        if not len(movable_slots):
            is_exhausted[source_shard] = True
            continue
        slot = movable_slots[np.abs(sizes[movable_slots] - load_gap / 2).argmin()]
        shards[slot] = target_shard
        loads[source_shard] -= sizes[slot]
        loads[target_shard] += sizes[slot]
        is_exhausted[target_shard] = False
    return shards


def _document_slot_expr(slot_map: SlotMap, id_column: str, text_column: str) -> Column:
    return slot_map.slot_of(
        xxhash64(text_bytes(column(text_column))), column(id_column).cast("long")
    )


def _with_shard_assignment(
    documents: DataFrame, slot_map: SlotMap, id_column: str, text_column: str
) -> DataFrame:
    with_slot_df = documents.withColumn(
        "virtual_slot", _document_slot_expr(slot_map, id_column, text_column)
    )
    return with_slot_df.withColumn("shard", slot_map.shard_of(col("virtual_slot")))


def _build_in_predicate(column_name: str, values: set[int]) -> str:
    return (
        f"{column_name} IN ({', '.join(map(str, sorted(values)))})"
        if values
        else "false"
    )


def _compute_shard_loads(
    shards: np.ndarray, sizes: np.ndarray, n_shards: int
) -> np.ndarray:
    loads = np.zeros(n_shards, np.int64)
    np.add.at(loads, shards[shards != _UNASSIGNED], sizes[shards != _UNASSIGNED])
    return loads
