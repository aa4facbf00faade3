"""Split large CSV files into parts, for tools that read a multiline CSV file in a single task.

Loadbay's own jobs do not need this step. A block starts inside a quoted field if and only if the preceding
blocks contain an odd number of quotes, and the per-block counts are computed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from loadbay.operators.joins import join_lookup
from loadbay.operators.snapshots import materialize, create_snapshot
from loadbay.runtime import (
    Location,
    require_disjoint_paths,
    session_settings,
    get_shuffle_partitions,
)
from loadbay.sources.deliveries import read_deliveries
from loadbay.sources.folders import replacing


def split_csv_files(
    spark: SparkSession,
    source: Location,
    destination: Location,
    part_bytes: int = 2**27,
) -> int:
    """Split the source CSV files into parts, overwrite the destination and return the number of parts.

    Each part contains its file's header and complete records, with the text unchanged. A file's parts still
    form one delivery, so any job can read the destination in place of the source. Quoting must be
    well-formed: an unclosed quote, or a line break in a header, raises ``ValueError``.
    """
    require_disjoint_paths(spark, source, destination)
    lines = _read_numbered_lines(spark, source, part_bytes)
    blocks = create_snapshot(
        _blocks(lines),
        n_parts=count_if("starts_part"),
        unsplittable=F.min(when(col("unsplittable"), col("file_path"))),
    )
    if blocks.figures["unsplittable"]:
        raise ValueError(
            f"{blocks.figures['unsplittable']} leaves a quote open and cannot be split"
        )

    # If a block starts inside a quoted field, its lines through the closing quote belong to the previous part.
    boundaries = blocks.select(
        "file_path", "block", "starts_inside", "first_odd", "earlier_part"
    )
    is_continuation = col("starts_inside") & coalesce(
        col("place") <= col("first_odd"), lit(True)
    )
    assigned_lines = join_lookup(lines, boundaries, ["file_path", "block"]).withColumn(
        "part", when(is_continuation, col("earlier_part")).otherwise(col("block"))
    )
    headers = blocks.rows.where("starts_part AND block > header.block").selectExpr(
        "file_id",
        "file_path",
        "block AS part",
        "-1L AS block",
        "0L AS place",
        "header.value",
    )
    n_parts = blocks.figures["n_parts"]
    parts = (
        assigned_lines.select(*headers.columns)
        .union(headers)
        .withColumn("part", xxhash64("file_path", "part"))
        .repartition(
            max(get_shuffle_partitions(spark), n_parts // 4), "file_id", "part"
        )
        .sortWithinPartitions("file_id", "part", "block", "place")
        .select("file_id", "part", "value")
    )
    with replacing(spark, destination) as staging_dir:
        parts.write.partitionBy("file_id", "part").text(staging_dir)
    return n_parts


def _read_numbered_lines(
    spark: SparkSession, source: Location, block_bytes: int
) -> DataFrame:
    """Read lines with their ``block`` offset and an increasing ``place`` ID, materialized to keep both stable."""
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    lines = read_deliveries(spark, lambda: reader.text(str(source))).withColumns(
        {
            "block": col("_metadata.file_block_start"),
            "place": monotonically_increasing_id(),
        }
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        return materialize(lines)


def _blocks(lines: DataFrame) -> DataFrame:
    """Return one row of split metadata per block. A line with an odd quote count opens or closes a quoted field."""

    def has_odd_quote_count(col_name: str) -> Column:
        return regexp_count(col_name, lit('"')) % 2 == 1

    has_content = ~col("value").isin("", "\r")
    block_stats = lines.groupBy("file_id", "file_path", "block").agg(
        count_if(has_odd_quote_count("value")).alias("n_odd"),
        F.min(when(has_odd_quote_count("value"), col("place"))).alias("first_odd"),
        F.min(when(has_content, struct("block", "place", "value"))).alias("first_line"),
    )
    file_window = Window.partitionBy("file_path")
    preceding_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        block_stats.withColumn(
            "starts_inside", (F.sum("n_odd").over(preceding_window) % 2).eqNullSafe(1)
        )
        .withColumn("starts_part", ~col("starts_inside") | (col("n_odd") > 0))
        .withColumn(
            "earlier_part",
            F.max(when(col("starts_part"), col("block"))).over(preceding_window),
        )
        .withColumn("header", F.min("first_line").over(file_window))
        .withColumn(
            "unsplittable",
            (F.sum("n_odd").over(file_window) % 2 == 1)
            | has_odd_quote_count("header.value"),
        )
        .drop("first_line")
    )
