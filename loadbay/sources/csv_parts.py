"""Split CSV files of any size into parts of complete records, so that one file can be parsed in parallel.

A small file is a single part. A large file is scanned in blocks, and a block cannot tell whether it starts inside
a quoted field. The first pass therefore computes each block's final quote state for both possible initial states.
Chaining those states in file order identifies the records that span a block boundary. The second pass parses each
block locally, skipping the fragments of those records; only the fragments are shuffled and reassembled. Both code
paths produce the same records.
"""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    lit,
    make_valid_utf8,
    rtrim,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.functions import csv_text
from loadbay.operators.joins import join_lookup
from loadbay.operators.rows import derive_once
from loadbay.operators.snapshots import Snapshot, create_snapshot
from loadbay.runtime import (
    Location,
    get_setting_bytes,
    session_settings,
    register_module_by_value,
)
from loadbay.sources.csv_lines import BLOCK_SUMMARY_SCHEMA, LineParser
from loadbay.sources.deliveries import delivery_id_sql, get_listing_settings

register_module_by_value(__name__)

Source = Location | Sequence[str]

# Session config for the maximum file size parsed by a single task. Below the default, a single task is cheaper
# than scanning the file twice. A compressed file counts as eight times its size.
WHOLE_FILE_SETTING = "loadbay.csv.wholeFileBytes"
_WHOLE_FILE_BYTES = 32 * 1024 * 1024
_COMPRESSION_RATIO = 8
_IS_COMPRESSED = (
    r"rlike(_metadata.file_name, r'(?i)\.(gz|gzip|bz2|zst|zstd|lz4|snappy|deflate)$')"
)

# The first pass retains up to this much text at each block boundary. Longer fragments are re-read if needed.
KEPT_EDGE_BYTES = 128 * 1024

_SMALLEST_BLOCK_BYTES = 4 * 1024 * 1024
_UNLIMITED_BYTES = 2**50
_BLOCK_LABEL_SCHEMA = "task int, file_path string, block long, file_size long"
_PARTS_SCHEMA = "file_path string, starts_file boolean, numbers array<int>, text array<string>, picked array<array<string>>"
_WHOLE_TEXT_SQL = rf"make_valid_utf8({csv_text.strip_byte_order_mark('value')}) || if({_IS_COMPRESSED}, '\n', '')"
_PLANNING_LOCK = threading.Lock()

# Each block sets, preserves or toggles the quote state, so its final state is the last one set plus any toggles since.
# A record left open at a boundary continues only if the next block with a conclusive line closes it. Byte counts
# assume an LF after every line and exclude the BOM, so comparing them with the file size detects a missing final LF.
# This check is not possible for compressed files, whose uncompressed size is unknown.
_BLOCK_BOUNDARIES_SQL = """
    WITH placed AS (
        SELECT *,
               count_if(open_from_outside AND NOT open_from_inside) OVER so_far % 2 = 1 AS is_turned,
               last(if(closes IS NULL, NULL, task), true) OVER so_far AS last_decider,
               first(first_record, true) OVER so_far AS header,
               first_line IS NOT NULL AND count(first_line) OVER so_far = 1 AS is_first,
               lead(closes) IGNORE NULLS OVER so_far <=> true AS gets_closed,
               lead(block) OVER so_far IS NULL AS is_last,
               ((sum(n_bytes) OVER so_far) - file_size IN (1, -2)) IS TRUE AS lacks_lf
        FROM {surveyed}
        WINDOW so_far AS (PARTITION BY file_path ORDER BY block)
    ), ended AS (
        SELECT *,
               gets_closed AND is_turned != (true <=> last(
                   if(open_from_outside = open_from_inside, open_from_outside != is_turned, NULL), true
               ) OVER (PARTITION BY file_path ORDER BY block)) AS is_continued
        FROM placed
    ), linked AS (
        SELECT *, lag(if(is_continued, last_decider, NULL)) OVER (PARTITION BY file_path ORDER BY block) AS opened_in
        FROM ended
    )
    SELECT task, file_path, block, n_lines, opened_in, make_valid_utf8(string(header)) AS header,
           if(opened_in IS NULL, 0, coalesce(head_end, n_lines)) AS own_start,
           if(is_continued, coalesce(tail_start, n_lines), n_lines) AS own_end,
           if(own_start = 0, NULL, string(if(closes IS NULL, tail, head))) AS head,
           if(own_end = n_lines, NULL, string(tail)) AS tail,
           is_first AND first_line < own_end AS starts_file,
           is_first AND first_line = own_end AS has_cut_header,
           is_last AND lacks_lf AND ends_in_cr AS has_lone_cr
    FROM linked
"""
_BLOCK_BOUNDARY_METRICS = {
    "n_crossed": "count(opened_in)",
    "n_unkept": "count_if(own_start > 0 AND head IS NULL OR own_end < n_lines AND tail IS NULL)",
    "n_cut_headers": "count_if(has_cut_header)",
    "n_lone_cr": "count_if(has_lone_cr)",
}


class CsvScan:
    """A scan of a CSV file, directory or list of files. The first pass over large files runs on construction.

    Records are never truncated; one that exceeds Spark's limits fails the job. A compressed file has its own
    end-of-stream marker, so a trailing CR does not indicate truncation and is treated as a line terminator.

    Use ``by_position`` when the ``numbers`` passed to ``parts`` do not depend on the header. A compressed file that
    fits in one block then skips the first pass and is decompressed only once.

    Use ``bounded_parts`` when each file is small enough for one task and has its header on the first line. This mode
    supports only ``parts``. Files are not split, so there is no first pass, and large files are streamed.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        sep: str = ",",
        by_position: bool = False,
        bounded_parts: bool = False,
    ):
        paths = list(source) if isinstance(source, (list, tuple)) else [str(source)]
        size_threshold = int(spark.conf.get(WHOLE_FILE_SETTING, str(_WHOLE_FILE_BYTES)))
        is_large = f"_metadata.file_size * if({_IS_COMPRESSED}, {_COMPRESSION_RATIO}, 1) > {size_threshold}"

        def read_text(**options) -> DataFrame:
            with session_settings(spark, get_listing_settings(spark)):
                return spark.read.text(paths, recursiveFileLookup=True, **options)

        def has_matching_files(condition: str) -> bool:
            return files_df.where(condition).rdd.getNumPartitions() > 0

        files_df = read_text(wholetext=True)
        self.sep = sep
        self._small = files_df
        self._large = None
        self._uncut = None
        # These checks use only the sizes from Spark's file listing and read no data.
        n_bytes = int(
            str(files_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
        )
        if n_bytes * _COMPRESSION_RATIO > size_threshold and has_matching_files(
            is_large
        ):
            self._small = files_df.where(f"NOT {is_large}")
            lines_df = read_text(lineSep="\n")
            block_bytes = _choose_block_bytes(spark, n_bytes)
            if bounded_parts:
                self._uncut = _label_block_lines(
                    lines_df.where(is_large), _UNLIMITED_BYTES
                )
                return
            is_unsplit = f"{is_large} AND {_IS_COMPRESSED} AND _metadata.file_size <= {block_bytes}"
            if by_position and has_matching_files(is_unsplit):
                self._uncut = _label_block_lines(
                    lines_df.where(is_unsplit), block_bytes
                )
                is_large = f"{is_large} AND NOT ({is_unsplit})"
            if self._uncut is None or has_matching_files(is_large):
                self._large = _BlockIndex(
                    _label_block_lines(lines_df.where(is_large), block_bytes),
                    LineParser(sep),
                )

    def headers(self) -> DataFrame:
        """Return the ``file_path`` and ``header`` (first record) of each file that has at least one record."""
        header_sql = csv_text.first_record_or_malformed(_WHOLE_TEXT_SQL, self.sep)
        files_df = self._small.select("_metadata", "value")
        headers_df = derive_once(files_df, {"header": header_sql}).select(
            "_metadata.file_path", "header"
        )
        if self._large:
            headers_df = headers_df.union(self._large.headers())
        return headers_df.where("header != ''")

    def parts(
        self, numbers: str | None = None, n_fields: int | None = None
    ) -> DataFrame:
        """Return one row per part, with ``file_id``, ``file_path``, ``starts_file``, ``numbers`` and ``records``.

        ``numbers`` is a SQL expression over ``header`` and ``file_path`` giving the positions of the fields to select.
        Each record has either its raw ``text``, as returned by ``csv_text.split_records_with_malformed``, or its
        selected values in ``picked``. Records with ``picked`` values are well-formed and have ``n_fields`` fields,
        if specified. The first part of a file includes the header record.
        """
        numbers = f"CAST(if(header IS NULL, NULL, {numbers or 'NULL'}) AS array<int>) AS numbers"
        records_sql = f"{csv_text.split_records_with_malformed(_WHOLE_TEXT_SQL, self.sep)} AS text"
        parts_df = self._small.selectExpr(
            "_metadata.file_path", records_sql, "get(text, 0) AS header"
        ).selectExpr(
            "file_path",
            "true AS starts_file",
            numbers,
            "text",
            "CAST(array() AS array<array<string>>) AS picked",
        )
        if self._large:
            parts_df = parts_df.union(self._large.parts(numbers, n_fields))
        if self._uncut is not None:
            parts_df = parts_df.union(
                _parse_unsplit_files(self._uncut, self.sep, numbers, n_fields)
            )
        file_id_sql = f"{delivery_id_sql('file_path')} AS file_id"
        return parts_df.selectExpr(
            file_id_sql,
            "file_path",
            "starts_file",
            "numbers",
            "arrays_zip(text, picked) AS records",
        )


class _BlockIndex:
    """An index of the blocks of large files and the line range each parses locally. Other lines are blanked.

    Only a few numbers per scan task are broadcast for the join with the lines.
    """

    def __init__(self, lines_df: DataFrame, parser: LineParser):
        blocks = _resolve_block_boundaries(lines_df, parser)
        if blocks.figures["n_lone_cr"]:
            # The text reader hides whether a line ended in LF. Double a trailing bare CR so it is not treated as CRLF.
            last_lines_df = blocks.rows.where("has_lone_cr").selectExpr(
                "task", "n_lines - 1 AS line_no", r"'\r' AS cr"
            )
            joined_df = lines_df.join(
                broadcast(last_lines_df), ["task", "line_no"], "left"
            )
            lines_df = joined_df.withColumn("line", concat_ws("", "line", "cr"))
            blocks = _resolve_block_boundaries(lines_df, parser)
        self._lines = lines_df
        self._parser = parser
        self._blocks = blocks.rows
        self._crossing = (
            _reassemble_split_records(lines_df, blocks)
            if blocks.figures["n_crossed"]
            else None
        )
        if blocks.figures["n_cut_headers"]:
            full_headers = create_snapshot(
                self._crossing.where("starts_file").selectExpr(
                    "file_path", "record AS whole"
                )
            )
            self._blocks, self._crossing = (
                join_lookup(df, full_headers, ["file_path"], "left").withColumn(
                    "header", coalesce("whole", "header")
                )
                for df in (self._blocks, self._crossing)
            )

    def headers(self) -> DataFrame:
        return self._blocks.where("starts_file OR has_cut_header").select(
            "file_path", "header"
        )

    def parts(self, numbers: str, n_fields: int | None) -> DataFrame:
        with_header_df = self._blocks.where("header IS NOT NULL")
        line_ranges_df = with_header_df.selectExpr(
            "task", "own_start", "own_end", "starts_file", numbers
        )
        local_lines_df = self._lines.join(broadcast(line_ranges_df), "task").selectExpr(
            "if(line_no = 0, struct(label.file_path, starts_file, numbers), NULL) AS label",
            "if(line_no >= own_start AND line_no < own_end, line, '') AS line",
        )
        parts_df = _parse_blocks(local_lines_df, self._parser, n_fields)
        if self._crossing is None:
            return parts_df
        return parts_df.union(
            self._crossing.selectExpr(
                "file_path", "starts_file", numbers, "array(record)", "array()"
            )
        )


def _parse_unsplit_files(
    lines_df: DataFrame, sep: str, numbers: str, n_fields: int | None
) -> DataFrame:
    """Parse single-block files into parts. Each task parses all of its lines locally."""
    header = when(col("line_no") == 0, rtrim(make_valid_utf8("line"), lit("\r")))
    with_header_df = lines_df.select(
        "line_no", "line", "label.file_path", header.alias("header")
    )
    with_numbers_df = with_header_df.selectExpr("*", "true AS starts_file", numbers)
    label_sql = (
        "if(line_no = 0, struct(file_path, starts_file, numbers), NULL) AS label"
    )
    return _parse_blocks(
        with_numbers_df.selectExpr(label_sql, "line"), LineParser(sep), n_fields
    )


def _parse_blocks(
    lines_df: DataFrame, parser: LineParser, n_fields: int | None
) -> DataFrame:
    """Parse blocks that start on a record boundary into parts. The block label supplies the first three columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PARTS_SCHEMA))

    def parse_block(
        label: dict, batches: Iterator[pa.Array]
    ) -> Iterator[pa.RecordBatch]:
        for records in filter(len, parser.records(batches)):
            selected = parser.pick(records, label["numbers"], n_fields)
            unparsed = (
                pc.if_else(selected.is_null(), records, None)
                if selected.null_count
                else records[:0]
            )
            list_arrays = (
                pa.ListArray.from_arrays([0, len(array)], array)
                for array in (unparsed.view(pa.string()), selected)
            )
            yield pa.record_batch(
                [*([value] for value in label.values()), *list_arrays], arrow_schema
            )
            label["starts_file"] = False

    return _map_blocks(lines_df, parse_block, _PARTS_SCHEMA).withColumn(
        "text", expr("transform(text, t -> make_valid_utf8(t))")
    )


def _choose_block_bytes(spark: SparkSession, n_bytes: int) -> int:
    bytes_per_core = max(
        math.ceil(n_bytes / spark.sparkContext.defaultParallelism),
        _SMALLEST_BLOCK_BYTES,
    )
    return min(
        get_setting_bytes(spark, "spark.sql.files.maxPartitionBytes"), bytes_per_core
    )


def _label_block_lines(lines_df: DataFrame, block_bytes: int) -> DataFrame:
    """Tag each ``line`` with its ``task`` and per-task ``line_no``. A task reads one block and labels its first line."""
    spark = lines_df.sparkSession
    labeled_df = lines_df.selectExpr(
        "spark_partition_id() AS task",
        f"monotonically_increasing_id() % {2**33} AS line_no",
        "value AS line",
        "_metadata.file_path",
        "_metadata.file_block_start AS block",
        f"if({_IS_COMPRESSED}, NULL, _metadata.file_size) AS file_size",
    ).selectExpr(
        *("task", "line_no", "line"),
        "if(line_no = 0, struct(task, file_path, block, file_size), NULL) AS label",
    )
    settings = {
        "maxPartitionBytes": block_bytes,
        "openCostInBytes": block_bytes,
        "maxPartitionNum": 2**31 - 1,
    }
    # Spark would recompute the input splits for each scan. Planning once pins them without persisting any data.
    with _PLANNING_LOCK, session_settings(
        spark, {f"spark.sql.files.{name}": value for name, value in settings.items()}
    ):
        planned_rdd = labeled_df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            planned_rdd, labeled_df._jdf.schema(), False
        ),
        spark,
    )


def _resolve_block_boundaries(lines_df: DataFrame, parser: LineParser) -> Snapshot:
    """Summarize each block, then use its neighbours to determine which lines it can parse locally."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(f"{_BLOCK_LABEL_SCHEMA}, {BLOCK_SUMMARY_SCHEMA}")
    )
    max_edge_bytes = KEPT_EDGE_BYTES

    def summarize_block(
        label: dict, batches: Iterator[pa.Array]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(
            [label | parser.survey(batches, max_edge_bytes)], arrow_schema
        )

    boundaries_df = lines_df.sparkSession.sql(
        _BLOCK_BOUNDARIES_SQL,
        surveyed=_map_blocks(
            lines_df, summarize_block, f"{_BLOCK_LABEL_SCHEMA}, {BLOCK_SUMMARY_SCHEMA}"
        ),
    )
    return create_snapshot(
        boundaries_df,
        **{
            name: expr(metric_sql)
            for name, metric_sql in _BLOCK_BOUNDARY_METRICS.items()
        },
    )


def _reassemble_split_records(lines_df: DataFrame, blocks: Snapshot) -> DataFrame:
    """Reassemble each ``record`` that spans a block boundary from the fragments its blocks skip."""
    fragments_sql = """array(
        struct(opened_in, 0L AS line_no, own_start AS end, head AS line, false AS starts_file),
        struct(task AS opened_in, own_end AS line_no, n_lines AS end, tail AS line, has_cut_header AS starts_file)
    )"""
    fragments_df = blocks.rows.selectExpr(
        "task", "file_path", "header", "block", f"inline({fragments_sql})"
    ).where("line_no < end")
    if blocks.figures["n_unkept"]:
        missing_df = fragments_df.where("line IS NULL").selectExpr(
            "task", "block", "opened_in", "line_no AS start", "end"
        )
        reread_df = lines_df.join(broadcast(missing_df), "task").where(
            "line_no >= start AND line_no < end"
        )
        fragments_df = fragments_df.unionByName(
            reread_df.select("opened_in", "block", "line_no", "line"),
            allowMissingColumns=True,
        )
    record = array_join(
        sort_array(collect_list(struct("block", "line_no", "line")))["line"], "\n"
    )
    return fragments_df.groupBy("opened_in").agg(
        *(F.max(name).alias(name) for name in ("file_path", "header", "starts_file")),
        rtrim(make_valid_utf8(record), lit("\r")).alias("record"),
    )


def _map_blocks(
    lines_df: DataFrame,
    func: Callable[[dict, Iterator[pa.Array]], Iterator],
    schema: str,
) -> DataFrame:
    """Call ``func`` in each scan task with the block's label and lines."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            line_batches = (
                batch["line"].cast(pa.binary())
                for batch in chain([first_batch], batches)
            )
            yield from func(json.loads(first_batch["label"][0].as_py()), line_batches)

    # Spark computes the batch size after each row, which is slow for a nested column even when it is null.
    label_json = to_json("label", {"ignoreNullFields": "false"}).alias("label")
    return lines_df.select(label_json, "line").mapInArrow(process_partition, schema)
