"""Corpus preparation pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages except the last
preserve their input columns, regardless of name; the last ignores columns it does not need. In every stage,
null text is treated as empty, long documents are processed by a single task without truncation, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from loadbay.llm.documents import keep_representatives, text_bytes
from loadbay.llm.exact_dedup import find_exact_duplicates
from loadbay.llm.mixing import plan_mix
from loadbay.llm.quality import fit_quality_model
from loadbay.llm.queries import (
    MAX_BIT_DISTANCE,
    MAX_EPOCHS,
    QUALITY_THRESHOLD,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    production_tokenizer,
    read_table,
)
from loadbay.llm.simhash import find_near_duplicates
from loadbay.runtime import fresh_folder, join_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labels in ``sf_dir``. Without labels, keep all rows."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return model.accepted(docs, QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the smallest ID. Rows without an ID are retained."""
    return keep_representatives(docs, find_exact_duplicates(docs), "keep_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per SimHash cluster. Rows without an ID are retained."""
    clusters = find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return keep_representatives(docs, clusters, "component_id")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return whole documents, ordered and repeated according to the mix plan. Blank documents are excluded."""
    return plan_mix(docs, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS).rows(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and flag whether the token IDs decode to the original text."""
    round_trip = production_tokenizer(spark).round_trip(col("text"))
    return docs.select("doc_id", "source", "text", round_trip.alias("trip")).select(
        "doc_id",
        "source",
        size("trip.ids").cast("long").alias("n_tokens"),
        "trip.ids",
        (col("trip.decoded") == text_bytes(col("text"))).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to the shared directory."""
    output_dir = fresh_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(join_path(output_dir, name))
        docs = spark.read.parquet(join_path(output_dir, name))
    return docs
