"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Slot ``n`` maps to the point ``n / golden ratio`` modulo 1 and is assigned to the source whose interval of the
cumulative targets contains it. Each source's documents are shuffled per epoch, concatenated and split into
fixed-size blocks. A source's k-th slot receives its k-th block, and blocks without a slot are dropped.
The full mix and any contiguous range of it therefore match the target proportions to within a few blocks.
Running totals are computed over ordered slices, so neither a skewed source nor a large number of sources
ends up in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    regexp_count,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from loadbay.llm.documents import WORD, column
from loadbay.operators.joins import join_lookup, join_on
from loadbay.operators.ordering import number_rows, add_running_totals
from loadbay.operators.snapshots import Snapshot, materialize, create_snapshot
from loadbay.runtime import get_shuffle_partitions

# 2 ** 64 divided by the golden ratio. Integer arithmetic keeps the points exact for any number of slots.
_GOLDEN_RATIO_INCREMENT = 11400714819323198485
_CELLS_PER_SOURCE = 4
_KEY_COLUMNS = ("doc_id", "text_hash", "source")


@dataclass(frozen=True)
class MixPlan:
    """A plan for a mix of ``n_slots`` blocks of ``block_words`` words.

    ``documents`` has one row per input row: ``doc_id``, ``text_hash``, ``source``, ``copy`` (its number among
    duplicate rows), ``size``, ``source_size`` and the source's ``target``. ``pieces`` has one row per document
    segment in a block: ``slot``, the first four columns above, ``epoch``, ``offset`` in the block, ``first_word``
    and ``n_words``. Slots define the output order. A slot stays empty if its source has exhausted its epochs.
    """

    documents: DataFrame
    pieces: DataFrame
    n_slots: int
    block_words: int
    has_equal_rows: bool

    def usage(self) -> DataFrame:
        """Return ``documents`` with the number of words ``taken`` (including repeats) and the ``first_slot``."""
        join_keys = [*_KEY_COLUMNS, "copy"]
        usage_df = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return join_on(
            self.documents, usage_df, join_keys, "left", nulls_match=True
        ).fillna({"taken": 0})

    def rows(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ) -> DataFrame:
        """Return the full document row once for each time the document starts in the mix.

        Rows are sorted by slot, and each partition holds a contiguous range of slots.
        """
        document_key = struct(
            *_build_key_columns(id_column, text_column, source_column)
        ).alias("identity")
        keyed_df = documents.select(document_key, struct("*").alias("row"))
        if self.has_equal_rows:
            keyed_df = keyed_df.groupBy("identity").agg(
                min_by("row", to_json("row")).alias("row")
            )
        starts_df = self.pieces.where("first_word = 0").select(
            struct(*_KEY_COLUMNS).alias("identity"), "slot", "offset"
        )
        n_partitions = get_shuffle_partitions(documents.sparkSession)
        partition_id = F.expr(f"int(slot div {self.n_slots // n_partitions + 1})")
        partitioned_df = keyed_df.join(
            starts_df.hint("merge"), "identity"
        ).repartitionById(n_partitions, partition_id)
        return partitioned_df.sortWithinPartitions("slot", "offset").select("row.*")


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 1024,
    min_slots: int = 65_536,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, sampling sources in proportion to ``weights``.

    A mapping gives weights by source name, and unlisted sources get zero. A sequence is assigned round-robin to
    the sources, sorted by code point with nulls last. Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed by weight. A source deviates from its target by at most a few blocks,
    so the block size is reduced below ``block_words`` if needed to reach ``min_slots`` blocks.

    A null source is treated as a separate source. Null or blank texts have size 0 and are never sampled, and
    very long texts span many blocks. Duplicate rows and rows that share an id count as separate documents. An
    empty table gives an empty mix, and other columns are ignored. The result is deterministic for the same rows
    and ``seed``.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or share < 0
        or max_epochs <= 0
        or min(block_words, min_slots) < 1
    ):
        raise ValueError(
            "weights and share must not be negative, and epochs, blocks and slots must be positive"
        )
    word_count = coalesce(regexp_count(column(text_column), lit(WORD)), lit(0)).cast(
        "long"
    )
    sizes_df = documents.select(
        *_build_key_columns(id_column, text_column, source_column),
        word_count.alias("size"),
    )
    sizes_snapshot = create_snapshot(
        sizes_df.groupBy(*sizes_df.columns)
        .count()
        .select(*sizes_df.columns, explode(sequence(lit(1), "count")).alias("copy")),
        n_repeats=count_if(col("copy") > 1),
    )
    sources = _compute_source_targets(sizes_snapshot.rows, weights, share, max_epochs)
    n_words = sources.figures["n_words"] or 0
    block_words = max(min(block_words, n_words // min_slots), 1)
    n_slots = math.ceil(n_words / block_words)
    slots_df = _schedule(sources, n_words, n_slots)

    # Skip generating blocks beyond a source's last slot, since the join would drop them anyway.
    block_counts_df = slots_df.where("block = 0").select("source_no", "n_blocks")
    word_limit = least(
        floor(col("source_size") * max_epochs), col("n_blocks") * block_words
    )
    limits_df = join_lookup(sources.rows, block_counts_df, ["source_no"]).withColumn(
        "supply", word_limit
    )
    blocks_df = _build_shuffled_blocks(
        join_lookup(sizes_snapshot.rows, limits_df, ["source"], nulls_match=True),
        block_words,
        seed,
    )
    pieces_df = blocks_df.join(slots_df, ["source_no", "block"]).select(
        "slot", *_KEY_COLUMNS, "copy", "epoch", "offset", "first_word", "n_words"
    )
    document_targets_df = join_lookup(
        sizes_snapshot.rows,
        sources.select("source", "source_size", "target"),
        ["source"],
        nulls_match=True,
    )
    return MixPlan(
        document_targets_df,
        pieces_df,
        n_slots,
        block_words,
        sizes_snapshot.figures["n_repeats"] > 0,
    )


def _build_key_columns(
    id_column: str, text_column: str, source_column: str
) -> list[Column]:
    key_exprs = (
        column(id_column).cast("long"),
        xxhash64(column(text_column)),
        column(source_column).cast("string"),
    )
    return [expr.alias(name) for expr, name in zip(key_exprs, _KEY_COLUMNS)]


def _compute_source_targets(
    sizes_df: DataFrame, weights, share: float, max_epochs: float
) -> Snapshot:
    """Return each ``source`` with its ``source_no``, ``source_size``, ``target`` and integer word ``quota``."""
    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = number_rows(totals_df, [col("source").asc_nulls_last()], "source_no")
    sources = materialize(
        sources.withColumns(
            {
                "weight": _source_weight_expr(weights),
                "cap": col("source_size") * max_epochs,
            }
        )
    )

    # Water-filling: at L words per unit weight, a source contributes min(cap, L * weight). Sources saturate in
    # cap / weight order. Each possible number of saturated sources gives a candidate level, and the maximum is correct.
    weighted_df = sources.where("weight > 0").withColumn(
        "order", struct(F.expr("cap / weight"), "source_no")
    )
    cumulative_caps_df = add_running_totals(
        weighted_df, [], "order", "cap"
    ).withColumnRenamed("weight_below", "cap_below")
    cumulative_weights_df = add_running_totals(
        cumulative_caps_df.drop("weight_total"), [], "order", "weight"
    )
    word_budget = float(share * (sources.agg(F.sum("source_size")).first()[0] or 0))
    candidate_levels = (word_budget - col("cap_below")) / (
        col("weight_total") - col("weight_below")
    )
    level = cumulative_weights_df.agg(F.max(candidate_levels)).first()[0] or 0.0

    target = least(col("cap").cast("double"), level * col("weight"))
    return create_snapshot(
        sources.select(
            "source",
            "source_no",
            "source_size",
            target.alias("target"),
            floor(target).alias("quota"),
        ),
        n_words=F.sum("quota"),
    )


def _source_weight_expr(weights) -> Column:
    if not isinstance(weights, Mapping):
        weight_index = ((col("source_no") - 1) % len(weights)).cast("int")
        return get(lit([float(weight) for weight in weights]), weight_index)
    weight_cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*weight_cases, lit(0.0))


def _build_shuffled_blocks(
    documents: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents per epoch and split them into pieces at block boundaries."""
    epochs = sequence(lit(0), F.expr("(supply - 1) div source_size"))
    key_columns = ["doc_id", "text_hash", "copy"]
    epochs_df = (
        documents.where("size > 0 AND supply > 0")
        .withColumn("epoch", explode(epochs))
        .withColumn(
            "order",
            struct("epoch", xxhash64(lit(seed), "epoch", *key_columns), *key_columns),
        )
    )
    blocks_df = (
        add_running_totals(epochs_df, ["source_no"], "order", "size")
        .withColumnRenamed("weight_below", "begin")
        .where("begin < supply")
        .withColumn("end", least(col("begin") + col("size"), "supply"))
        .withColumn(
            "block",
            explode(
                F.expr(
                    f"sequence(begin div {block_words}, (end - 1) div {block_words})"
                )
            ),
        )
    )
    block_start = col("block") * block_words
    piece_start = greatest("begin", block_start)
    return blocks_df.select(
        *("source_no", "block", "source", "epoch", *key_columns),
        (piece_start - block_start).alias("offset"),
        (piece_start - col("begin")).alias("first_word"),
        (least("end", block_start + block_words) - piece_start).alias("n_words"),
    )


def _schedule(sources: Snapshot, n_words: int, n_slots: int) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and a ``block``, its rank among that source's ``n_blocks`` slots."""
    # Bucket points into cells to turn the range join into an equi-join. Each source overlaps a few cells.
    cell_size = max(
        math.ceil(n_words / (_CELLS_PER_SOURCE * max(sources.n_rows, 1))), 1
    )
    intervals_df = add_running_totals(
        sources.rows.where("quota > 0"), [], "source_no", "quota"
    ).selectExpr(
        "source_no",
        "weight_below AS low",
        "weight_below + quota AS high",
        f"explode(sequence(weight_below div {cell_size}, (weight_below + quota - 1) div {cell_size})) AS cell",
    )
    fraction_sql = f"CAST(id AS DECIMAL(17)) * {_GOLDEN_RATIO_INCREMENT}BD % {2**64}BD"
    points_df = sources.rows.sparkSession.range(n_slots).selectExpr(
        "id AS slot",
        f"CAST({fraction_sql} AS DECIMAL(20)) * CAST({n_words} AS DECIMAL(17)) div {2**64}BD AS point",
    )
    assigned_df = (
        join_lookup(
            points_df.withColumn("cell", F.expr(f"point div {cell_size}")),
            intervals_df,
            ["cell"],
        )
        .where("low <= point AND point < high")
        .select("source_no", "slot", lit(1).alias("one"))
    )
    ranked_df = add_running_totals(assigned_df, ["source_no"], "slot", "one")
    return ranked_df.selectExpr(
        "source_no", "weight_below AS block", "weight_total AS n_blocks", "slot"
    )
