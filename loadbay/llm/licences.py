"""Licence notice detection with a positional index of each template's rarest word, using only DataFrame operations.

The first pass computes the document frequency of every template word. For each template, the index stores an
anchor, the key phrase word with the highest inverse document frequency (IDF), and its offset. Every occurrence
of a notice contains its anchor, so the second pass looks up only anchors without losing recall. Each hit gives a
candidate start position, and the template's other postings are checked against the words at or near their expected
offsets. A candidate matches if it has every key phrase and enough of the IDF weight. Full texts are never shuffled.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    forall,
    get,
    greatest,
    length,
    lit,
    log,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from loadbay.llm.documents import column
from loadbay.llm.licence_templates import BASE_PHRASES, NOTICES, Template
from loadbay.operators.joins import join_lookup
from loadbay.operators.snapshots import materialize, create_metrics_df

# Matches runs of ASCII letters, digits and non-ASCII characters in lowercased text.
LICENCE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_POSTINGS_SCHEMA = (
    "template int, label string, yields boolean, offset int, word string, phrase int"
)


@dataclass(frozen=True)
class LicenceScan:
    """Licence scan results. ``documents`` has ``doc_id``, ``text_hash`` and ``n_words`` for each input row.

    ``matches`` has ``doc_id``, ``text_hash``, ``template`` (index in the template list), ``label``,
    ``first_word`` (0-based start position) and ``score`` (fraction of the template's IDF weight matched).
    """

    documents: DataFrame
    matches: DataFrame

    def per_document(self, **aggregations: Column) -> DataFrame:
        """Return each document with its sorted ``labels``, maximum ``score`` (or 0) and match ``aggregations``."""
        join_keys = ["doc_id", "text_hash"]
        summary_df = self.matches.groupBy(*join_keys).agg(
            array_sort(collect_set("label")).alias("labels"),
            F.max("score").alias("score"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        return (
            join_lookup(self.documents, summary_df, join_keys, "left", nulls_match=True)
            .withColumns(
                {
                    "labels": coalesce("labels", array()),
                    "score": coalesce("score", lit(0.0)),
                }
            )
            .drop("text_hash")
        )


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = (*BASE_PHRASES, *NOTICES),
    min_score: float = 0.5,
    max_shift: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LicenceScan:
    """Find all template matches in the full text of each document, including overlapping matches.

    The first key phrase determines the match position. Other phrases and words may be up to ``max_shift``
    positions from their template offsets, allowing a few insertions or deletions. Case (A to Z) and ASCII
    punctuation are ignored. The templates are broadcast; their size depends on the caller, not on the corpus.

    Null text has no words or matches, and a very long text is held fully in memory. Duplicate rows and rows that
    share an id are each scanned as is. Empty input returns no rows, and other columns are ignored.
    """
    spark = documents.sparkSession
    postings = [
        posting
        for template_id, template in enumerate(templates)
        for posting in _build_postings(template_id, template)
    ]
    text = coalesce(column(text_column).cast("string"), lit(""))
    lowercase_text = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    tokens_df = documents.select(
        column(id_column).cast("long").alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        regexp_extract_all(lowercase_text, lit(LICENCE_WORD), 0).alias("words"),
    )
    vocabulary = split(
        lit(" ".join(sorted({posting["word"] for posting in postings}))), " "
    )
    doc_stats_df = materialize(
        tokens_df.select(
            "doc_id",
            "text_hash",
            size("words").cast("long").alias("n_words"),
            array_intersect("words", vocabulary).alias("licence_words"),
        )
    )
    index_df = materialize(
        _build_template_index(
            create_metrics_df(spark, postings, _POSTINGS_SCHEMA), doc_stats_df
        )
    )

    # An anchor outside the first key phrase may be shifted, so it gives several candidate start positions.
    shifts = sequence(lit(-max_shift), lit(max_shift))
    anchor_shifts = explode(when(col("phrase") > 1, shifts).otherwise(array(lit(0))))
    anchors_df = index_df.select(
        "word", "template", "offset", "length", anchor_shifts.alias("shift")
    )
    # The slice is evaluated in the join's generated code, which avoids copying a long text for every hit.
    context_words = F.slice(
        "words", col("from") + 1, col("start") + col("length") + max_shift - col("from")
    )
    candidates_df = (
        tokens_df.select("*", posexplode_outer("words").alias("place", "word"))
        .join(broadcast(anchors_df), "word")
        .withColumn("start", col("place") - col("offset") - col("shift"))
        .withColumn("from", greatest(col("start") - max_shift, lit(0)))
        .select(
            "doc_id",
            "text_hash",
            "template",
            "start",
            "from",
            context_words.alias("nearby"),
        )
        .distinct()
    )

    def has_word_at(posting: Column, shift: Column) -> Column:
        return get(
            "nearby", col("start") - col("from") + posting["offset"] + shift
        ).eqNullSafe(posting["word"])

    def has_phrase(phrase: Column) -> Column:
        def has_phrase_at(shift: Column) -> Column:
            return forall(
                "postings",
                lambda posting: (posting["phrase"] != phrase)
                | has_word_at(posting, shift),
            )

        return when(phrase == 1, has_phrase_at(lit(0))).otherwise(
            exists(shifts, has_phrase_at)
        )

    def sum_idf(postings_col: Column) -> Column:
        return aggregate(
            postings_col, lit(0.0), lambda acc, posting: acc + posting["idf"]
        )

    matched_postings = F.filter(
        "postings",
        lambda posting: exists(shifts, lambda shift: has_word_at(posting, shift)),
    )
    matches_df = (
        candidates_df.join(broadcast(index_df), "template")
        .where(forall(sequence(lit(1), "n_phrases"), has_phrase))
        .withColumn("score", sum_idf(matched_postings) / sum_idf(col("postings")))
        .where(col("score") >= min_score)
    )
    first_word = greatest("start", lit(0)).cast("long").alias("first_word")
    most_specific_df = _keep_most_specific_matches(matches_df).select(
        "doc_id", "text_hash", "template", "label", first_word, "score"
    )
    return LicenceScan(doc_stats_df.drop("licence_words"), most_specific_df)


def _build_postings(template_id: int, template: Template) -> list[dict]:
    """Build one posting per template word. Key phrases are numbered from 1; other words have ``phrase`` 0."""
    wording = template.wording if "[" in template.wording else f"[{template.wording}]"
    segments = [
        re.findall(LICENCE_WORD, segment)
        for segment in re.split(r"[\[\]]", wording.translate(_LOWER_CASE))
    ]
    if len(segments) % 2 == 0 or not all(segments[1::2]):
        raise ValueError(
            f"the template {template.wording!r} needs paired brackets and a key phrase in each pair"
        )
    words = [
        (word, i % 2 * (i + 1) // 2)
        for i, segment in enumerate(segments)
        for word in segment
    ]
    return [
        {"template": template_id, "label": template.label, "yields": template.yields}
        | {"offset": offset, "word": word, "phrase": phrase}
        for offset, (word, phrase) in enumerate(words)
    ]


def _build_template_index(postings_df: DataFrame, doc_stats_df: DataFrame) -> DataFrame:
    """Build one row per template with its anchor's ``word``, ``offset`` and ``phrase``, and weighted ``postings``."""
    doc_freqs_df = (
        doc_stats_df.select(explode("licence_words").alias("word"))
        .groupBy("word")
        .count()
    )
    idf = 1 + log((doc_stats_df.count() + 1) / (coalesce("count", lit(0)) + 1))
    in_key_phrase = col("phrase") > 0
    return (
        postings_df.join(broadcast(doc_freqs_df), "word", "left")
        .withColumn("idf", idf)
        .groupBy("template", "label", "yields")
        .agg(
            F.max(
                when(
                    in_key_phrase,
                    struct("idf", length("word"), "offset", "word", "phrase"),
                )
            ).alias("rarest"),
            array_sort(collect_list(struct("offset", "word", "phrase", "idf"))).alias(
                "postings"
            ),
            count("*").cast("int").alias("length"),
            F.max("phrase").alias("n_phrases"),
            F.min(when(in_key_phrase, col("offset"))).alias("first_key"),
            F.max(when(in_key_phrase, col("offset"))).alias("last_key"),
        )
        .select("*", "rarest.word", "rarest.offset", "rarest.phrase")
    )


def _keep_most_specific_matches(matches_df: DataFrame) -> DataFrame:
    """Drop matches with ``yields`` set whose key phrase span is strictly contained in another match's span."""
    span_end = col("start") + col("last_key")
    window = Window.partitionBy("doc_id", "text_hash").orderBy(
        col("start") + col("first_key")
    )
    previous_max_end, running_max_end = (
        F.max(span_end).over(window.rangeBetween(Window.unboundedPreceding, end))
        for end in (-1, 0)
    )
    is_covered = coalesce(previous_max_end >= span_end, lit(False)) | (
        running_max_end > span_end
    )
    return matches_df.withColumn("is_covered", is_covered).where(
        "NOT (yields AND is_covered)"
    )
