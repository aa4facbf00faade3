"""Ranked lexical search with integer BM25 scores, using K2-treaps over the term-document matrix.

Each task splits its documents into size-bounded shards and stores one treap per shard, so no text or postings
are shuffled and common terms do not create hot keys. The matrix stores impacts, the document-dependent part of
the score. Term weights are computed at query time from the document frequencies of all shards. A task searches
its shards sequentially, one block of query items at a time. An item's current k-th score is its threshold for
the next shard, which prunes most ranges there. The per-task top-k results are merged at the end.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    ln,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.llm.documents import column, select_ids_and_bytes, limit_arrow_batch_size
from loadbay.llm.k2_treap import (
    LEVELS_TYPE,
    EMPTY_RESULTS,
    K2Treap,
    select_top_k_results,
    build_levels,
)
from loadbay.operators.joins import join_lookup
from loadbay.operators.ordering import top_n_per_group
from loadbay.operators.snapshots import create_snapshot
from loadbay.runtime import Location, register_module_by_value

register_module_by_value(__name__)

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Byte-level equivalent of TERM: lowercase ASCII letters and replace delimiters with spaces.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_SHARD_SCHEMA = (
    f"doc_ids array<long>, terms array<binary>, df array<int>, levels {LEVELS_TYPE}"
)
_RESULT_SCHEMA = "item_id long, doc_id long, score long"
# Each row is an entire shard, so Parquet must check page and row group sizes after every row.
_WRITE_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}
_TERMS_PER_DESCENT = 1024
# A task flushes its buffer once it exceeds this many results. Flushing only loses the pruning thresholds.
_HELD_ANSWERS = 1 << 20


@dataclass(frozen=True)
class LexicalIndex:
    """A persisted index. Each shard has ``doc_ids``, ``terms``, their document frequencies (``df``) and a treap."""

    shards: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> LexicalIndex:
        """Load the index that ``build_index`` wrote to ``folder``."""
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(str(folder)))

    def search(
        self,
        items: DataFrame,
        k: int,
        id_column: str = "item_id",
        text_column: str = "text",
        block_terms: int = 65_536,
    ) -> DataFrame:
        """Return up to ``k`` top-scoring documents per query item, keeping only positive scores.

        Returns ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``; ties are broken by ascending id. The score
        is the sum of weight times impact over the item's distinct terms. A term in df of N documents has weight
        ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A task holds one shard and about ``block_terms`` query terms
        in memory, but a very long item is never split.

        Rows that share an id are merged into one item. Items with a null id or no term in the corpus produce
        no rows, as does empty input. Other columns are ignored.
        """
        if k < 1 or block_terms < 1:
            raise ValueError("k and the block size must be positive")
        limit_arrow_batch_size(items.sparkSession)
        lowercase_text = translate(
            column(text_column).cast("string"),
            string.ascii_uppercase,
            string.ascii_lowercase,
        )
        terms = regexp_extract_all(lowercase_text, lit(TERM), 0).cast("array<binary>")
        exploded_df = items.select(
            column(id_column).cast("long").alias("item_id"),
            explode(terms).alias("term"),
        )
        query_terms = create_snapshot(
            exploded_df.where("item_id IS NOT NULL").distinct()
        )
        n_blocks = max(math.ceil(query_terms.n_rows / block_terms), 1)
        query_blocks_df = (
            join_lookup(
                query_terms.rows,
                self._weights(query_terms.rows.select("term").distinct()),
                ["term"],
            )
            .groupBy(pmod(F.hash("item_id"), lit(n_blocks)).alias("block"))
            .agg(
                sort_array(collect_list(struct("item_id", "term", "weight"))).alias(
                    "asked"
                )
            )
        )
        shards_df = self.shards.drop("df").withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = (shard for batch in batches for shard in batch.to_struct_array())
            for results in _search_shards(shards, k):
                yield pa.record_batch(
                    list(results.T), names=["item_id", "doc_id", "score"]
                )

        candidates_df = join_lookup(shards_df, query_blocks_df, ["block"]).mapInArrow(
            search_partition, _RESULT_SCHEMA
        )
        top_k_df = top_n_per_group(
            candidates_df, ["item_id"], [desc("score"), "doc_id"], k, "rank"
        )
        return top_k_df.select("item_id", "rank", "doc_id", "score")

    def _weights(self, terms_df: DataFrame) -> DataFrame:
        """Compute the IDF ``weight`` of each given ``term`` found in the corpus, keeping only positive weights."""
        n_documents = self.shards.agg(F.sum(size("doc_ids"))).first()[0] or 0
        doc_freqs_df = self.shards.select(inline(arrays_zip("terms", "df"))).toDF(
            "term", "df"
        )
        weight = floor(1000 * ln((2 * n_documents + 2) / (2 * F.sum("df") + 1)))
        matched_df = join_lookup(doc_freqs_df, terms_df, ["term"], "semi")
        return (
            matched_df.groupBy("term").agg(weight.alias("weight")).where("weight > 0")
        )


def build_index(
    documents: DataFrame,
    folder: Location,
    k1_tenths: int = 8,
    b_percent: int = 90,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 6 << 20,
) -> LexicalIndex:
    """Build a full-text index of all terms and write it to ``folder``, which must not already exist.

    Given N indexed documents with L terms in total, a term occurring tf times in a document of n terms has
    impact ``10 ** 9 * tf // (1000 * tf + k1_tenths * m)``, where ``m = 100 - b_percent + b_percent * n * N // L``.
    Only A to Z are lowercased. A shard covers about ``shard_bytes`` of text; a longer document is never split.

    Rows with a null id, null text or no terms are skipped. Rows are not deduplicated, so a duplicate row is
    counted twice and can be returned twice. Empty input produces an index that returns no results. Other
    columns are ignored.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError("k1 must not be negative, and b is between 0 and 100 percent")
    texts_df = select_ids_and_bytes(documents, id_column, text_column).where(
        "doc_id IS NOT NULL"
    )
    n_documents, n_terms = (
        texts_df.select("text")
        .mapInArrow(_count_terms, "n long")
        .agg(count_if(col("n") > 0), F.sum("n"))
        .first()
    )
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def compute_length_norm(doc_length: int) -> int:
        return k1_tenths * (
            100 - b_percent + b_percent * doc_length * n_documents // n_terms
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _split_into_shards(batches, shard_bytes):
            doc_ids, doc_terms = zip(*sorted(shard, key=lambda document: document[0]))
            vocabulary, doc_freqs, levels = _index_shard(
                doc_terms,
                np.array([compute_length_norm(len(terms)) for terms in doc_terms]),
            )
            arrays = (
                pa.array(doc_ids),
                vocabulary,
                pa.array(doc_freqs),
                pa.array(levels),
            )
            yield pa.record_batch(
                [pa.ListArray.from_arrays([0, len(array)], array) for array in arrays],
                schema,
            )

    texts_df.mapInArrow(index_partition, _SHARD_SCHEMA).write.options(
        **_WRITE_OPTIONS
    ).parquet(str(folder))
    return LexicalIndex.load(documents.sparkSession, folder)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_text_terms(text: bytes) -> int:
        is_space = (
            np.frombuffer(b" " + text.translate(_CASE_FOLD_TABLE), np.uint8) == 0x20
        )
        return np.count_nonzero(is_space[:-1] > is_space[1:])

    for batch in batches:
        yield pa.record_batch(
            {
                "n": pa.array(
                    map(count_text_terms, batch["text"].to_pylist()), pa.int64()
                )
            }
        )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[tuple[int, pa.Array]]]:
    """Group consecutive documents into shards of (doc_id, terms) pairs, skipping documents with no terms."""
    shard, n_bytes = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            if terms := text.translate(_CASE_FOLD_TABLE).split():
                shard.append((doc_id, pa.array(terms, pa.binary())))
                # Apply a minimum size to account for per-document memory overhead.
                n_bytes += max(len(text), 256)
            if n_bytes >= shard_bytes:
                yield shard
                shard, n_bytes = [], 0
    if shard:
        yield shard


def _index_shard(
    doc_terms: tuple[pa.Array, ...], length_norms: np.ndarray
) -> tuple[pa.Array, np.ndarray, list[dict]]:
    """Build a shard's vocabulary, document frequencies and treap of impacts.

    Rows are ordered by descending document frequency, so rare terms share cells only with other rare terms
    and their traversals terminate early at empty cells.
    """
    encoded = pa.concat_arrays(doc_terms).dictionary_encode()
    columns = np.repeat(np.arange(len(doc_terms)), [len(terms) for terms in doc_terms])
    postings, term_freqs = np.unique(
        columns << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    columns = postings >> 32
    term_ids = postings & 0xFFFFFFFF
    doc_freqs = np.bincount(term_ids).astype(np.int32)
    frequency_order = np.argsort(-doc_freqs, kind="stable")
    impacts = 10**9 * term_freqs // (1000 * term_freqs + length_norms[columns])
    levels = build_levels(np.argsort(frequency_order)[term_ids], columns, impacts)
    return encoded.dictionary.take(frequency_order), doc_freqs[frequency_order], levels


def _search_shards(shards: Iterator[pa.StructScalar], k: int) -> Iterator[np.ndarray]:
    """Yield the top (item_id, doc_id, score) results across shards, each joined to a block of query items."""
    results_by_block: dict[int, np.ndarray] = {}
    for shard in shards:
        block_id = shard["block"].as_py()
        results_by_block[block_id] = _search_shard(
            shard, k, results_by_block.get(block_id, EMPTY_RESULTS)
        )
        if sum(map(len, results_by_block.values())) > _HELD_ANSWERS:
            yield from results_by_block.values()
            results_by_block = {}
    yield from results_by_block.values()


def _search_shard(
    shard: pa.StructScalar, k: int, previous_results: np.ndarray
) -> np.ndarray:
    """Merge this shard's results into the running top ``k``. Ties are not pruned, since a lower id may win."""
    rows = pc.index_in(shard["asked"].values.field("term"), shard["terms"].values)
    query_terms = shard["asked"].values.filter(rows.is_valid())
    rows = rows.drop_null().to_numpy()
    if not len(rows):
        return previous_results
    treap = K2Treap(shard["levels"].as_py())
    doc_ids = shard["doc_ids"].values.to_numpy()
    item_ids, starts, query_ids = np.unique(
        query_terms.field("item_id").to_numpy(), return_index=True, return_inverse=True
    )
    weights = query_terms.field("weight").to_numpy()
    thresholds = _top_k_thresholds(item_ids, previous_results, k)
    results = [previous_results]
    boundaries = [
        *starts[np.flatnonzero(np.diff(starts // _TERMS_PER_DESCENT, prepend=-1))],
        len(rows),
    ]
    for chunk in map(slice, boundaries, boundaries[1:]):
        first, last = query_ids[chunk][[0, -1]]
        item_offsets, doc_indices, scores = treap.top_k(
            query_ids[chunk] - first,
            rows[chunk],
            weights[chunk],
            k,
            thresholds[first : last + 1],
        ).T
        results.append(
            np.column_stack(
                [item_ids[first + item_offsets], doc_ids[doc_indices], scores]
            )
        )
    return select_top_k_results(np.concatenate(results), k)[0]


def _top_k_thresholds(item_ids: np.ndarray, answers: np.ndarray, k: int) -> np.ndarray:
    """Return each item's k-th highest score, or 1 if it has fewer than ``k`` results."""
    top_results, ranks = select_top_k_results(answers, k)
    kth_results = top_results[(ranks == k - 1) & np.isin(top_results[:, 0], item_ids)]
    thresholds = np.ones(len(item_ids), np.int64)
    thresholds[np.searchsorted(item_ids, kth_results[:, 0])] = kth_results[:, 2]
    return thresholds
