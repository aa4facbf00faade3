"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

Each query processes a full table in the data directory and returns one row per document, page or result.
Long outputs are reduced to digests, which makes the results of two runs easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    crc32,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    when,
)

from loadbay.llm.bpe import Tokenizer
from loadbay.llm.cover_search import top_k_inner_products
from loadbay.llm.documents import quantize, text_bytes
from loadbay.llm.exact_dedup import find_exact_duplicates
from loadbay.llm.lexical_search import build_index
from loadbay.llm.licence_templates import BASE_PHRASES, NOTICES
from loadbay.llm.licences import scan_licences
from loadbay.llm.mixing import plan_mix
from loadbay.llm.quality import fit_quality_model
from loadbay.llm.sharding import SlotMap, plan_shards, compute_document_sizes
from loadbay.llm.simhash import find_near_duplicates
from loadbay.llm.substring_dedup import remove_repeated_windows
from loadbay.llm.suffix_dedup import remove_later_copies
from loadbay.llm.warc import read_archives, write_archives
from loadbay.llm.whitening import fit_whitening, identity_error
from loadbay.operators.snapshots import materialize_parquet
from loadbay.runtime import Location, fresh_folder, join_path
from loadbay.sources.datasets import get_dataset_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
QUALITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(get_dataset_path(data_dir, name))


def production_tokenizer(
    spark: SparkSession, tokenizer_dir: Location | None = None
) -> Tokenizer:
    """Load the 50k byte-level BPE tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        spark, join_path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def warc_round_trip(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Write all pages to WARC, storing duplicate payloads as revisit records, and read back the record metadata."""
    archive_dir = fresh_folder(spark, "archives")
    write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_dedup(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def substring_dedup(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Remove all 35-word windows that occur more than once, and return counts and a digest per document."""
    deduplicated_df = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window_words=35
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the retained copy."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "identity"
    )


def mix_sources(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count the words sampled per document in a corpus-sized mix with round-robin source weights of 5, 2 and 1."""
    mix_plan = plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS
    )
    return mix_plan.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "first_slot"
    )


def quality_scores(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Train a quality model with 20% of the labels held out, then score every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return model.scored(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def top_k_search(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find the top 5 other vectors by inner product for every 50th vector, quantizing to steps of 1/256."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k_inner_products(vectors_df.where("vec_id % 50 = 0"), vectors_df, k=5)


def licence_scan(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's licence labels, with the count and position range of its base phrase matches."""
    scan = scan_licences(
        read_table(spark, data_dir, "documents"), (*BASE_PHRASES, *NOTICES)
    )
    is_base = col("template") < len(BASE_PHRASES)
    summary_df = scan.per_document(
        n_base=count_if(is_base),
        first_word=F.min(when(is_base, col("first_word"))),
        last_word=F.max(when(is_base, col("first_word"))),
        base_labels=array_sort(collect_set(when(is_base, col("label")))),
    )
    return summary_df.select(
        "doc_id",
        "n_words",
        coalesce("n_base", lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        concat_ws(",", "base_labels").alias("base_labels"),
        concat_ws(",", "labels").alias("labels"),
        "score",
    )


def bpe_round_trip(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded bytes."""
    round_trip = production_tokenizer(spark).round_trip(col("text"))
    encoded_df = read_table(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("trip")
    )
    return encoded_df.select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("trip.ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("trip.decoded").alias("decoded_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier in the corpus, and return counts and a digest per document."""
    deduplicated_df = remove_later_copies(
        read_table(spark, data_dir, "documents"), min_bytes=100
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def lexical_search(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25 with k1 = 0.8 and b = 0.9."""
    documents = read_table(spark, data_dir, "documents")
    index = build_index(
        documents, fresh_folder(spark, "lexical_index"), k1_tenths=8, b_percent=90
    )
    return index.search(read_table(spark, data_dir, "benchmark"), k=10)


def whiten_embeddings(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each vector's first eight whitened components, one per row.

    Inputs are quantized to steps of 1/1024 with an offset of 100,000. ``explained`` is the component's
    explained variance ratio, and ``identity_error`` is measured on the whitened output.
    """
    vector = quantize(col("embedding"), 1024, offset=100_000)
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    whitening = fit_whitening(vectors_df, n_components=8)
    projected_df = vectors_df.withColumn(
        "projected", whitening.project(spark, col("vector"))
    )
    whitened_df = materialize_parquet(
        projected_df.select("vec_id", "projected.*"), "whitened"
    )
    variance_ratios = lit(
        (whitening.variances / whitening.total_variance).tolist()
    ).cast("array<double>")
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (col("at") + 1).alias("component"),
        lit(whitening.centre.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(variance_ratios, "at").alias("explained"),
        lit(identity_error(whitened_df)).alias("identity_error"),
    )


def shard_documents(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Assign documents to eight shards of similar byte size, using a slot map that is saved and reloaded.

    ``slot`` is the position within the shard, and ``law`` is the balancing metric. Because shards are balanced by
    bytes, a document's shard after growing to nine cannot be derived from its id, so ``grown_shard`` is null.
    """
    sizes_df = compute_document_sizes(
        read_table(spark, data_dir, "documents"),
        text_crc32=crc32(text_bytes(col("text"))),
    )
    slot_map_dir = fresh_folder(spark, "slot_maps")
    plan_shards(sizes_df, n_shards=8).save(spark, slot_map_dir)
    assigned_df = SlotMap.load(spark, slot_map_dir).place(sizes_df)
    return assigned_df.select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
