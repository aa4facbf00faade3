"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "row",
    "key",
    "name",
    "size",
    "score",
    "ids",
    "fingerprint",
    "words",
    "vector",
    "payload",
    "text_hash",
    "order",
    "_salt",
    "_slice",
    "_right_doc_id",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "a\x00b \x1c c",
    "no\xa0break space",
    "Üñí 漢字 🙂 İ",
)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows, with extra columns to test name collisions."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    columns = {
        "doc_id": pa.array([row[0] for row in padded_rows], pa.int64()),
        "text": pa.array([row[1] for row in padded_rows], pa.string()),
        "source": pa.array([row[2] for row in padded_rows], pa.string()),
        **{
            name: pa.array(["extra"] * len(padded_rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int, str | None]]:
    return list(enumerate(EDGE_CASE_TEXTS, first_id))
