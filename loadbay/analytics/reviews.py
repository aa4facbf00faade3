"""Text analytics for movie reviews. A term is a token that is neither empty nor a stop word."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    ln,
    lower,
    posexplode,
    size,
    struct,
    when,
)

from loadbay.functions import text
from loadbay.functions.values import total
from loadbay.operators.joins import join_lookup
from loadbay.operators.ordering import top_n_per_group
from loadbay.operators.rows import derive_once, filter_non_empty, repartition_small_scan
from loadbay.operators.sketches import frequent_values
from loadbay.operators.snapshots import create_snapshot
from loadbay.runtime import get_shuffle_partitions


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Return each review's lowercase tokens and token count; both are null if the text is null."""
    tokenized = reviews.select(
        "id_review", text.tokenize(col("review_str")).alias("review_token")
    )
    return tokenized.withColumn("n_tokens", array_size("review_token"))


def filter_stop_words(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Remove stop words from each review's tokens and count how many were removed."""
    filtered = tokenize_reviews(reviews).withColumn(
        "filtered_review", text.remove_stop_words("review_token", stop_words)
    )
    n_removed = col("n_tokens") - array_size("filtered_review")
    return filtered.select("id_review", "filtered_review", n_removed.alias("n_removed"))


def get_latest_review_texts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``review_str`` per ``review_id``, breaking ties by text descending."""
    return (
        filter_non_empty(reviews, "id_review")
        .where(col("review_str").isNotNull())
        .groupBy(col("id_review").alias("review_id"))
        .agg(
            F.max(struct("arrived_at", "review_str"))["review_str"].alias("review_str")
        )
    )


def review_term_counts(reviews: DataFrame, stop_words_df: DataFrame) -> DataFrame:
    """Count each term's occurrences, the reviews containing it, and how many of those are flagged positive."""
    review_text = col("review_str")
    tokenized = derive_once(
        repartition_small_scan(reviews.select("review_str")),
        {
            "words": text.split_words(review_text),
            "positive": text.contains_keyword(review_text),
        },
    )
    tokenized = derive_once(tokenized, {"distinct_words": array_distinct("words")})
    # Explode distinct words followed by all words, so counting reviews needs no review ID or extra shuffle.
    exploded = tokenized.select(
        "positive",
        size("distinct_words").alias("n_distinct"),
        posexplode(concat("distinct_words", "words")).alias("position", "term"),
    )
    is_distinct_entry = col("position") < col("n_distinct")
    term_counts = exploded.groupBy("term").agg(
        count_if(~is_distinct_entry).alias("n_occurrences"),
        count_if(is_distinct_entry).alias("n_reviews"),
        count_if(is_distinct_entry & col("positive")).alias("n_positive_reviews"),
    )
    return _filter_valid_terms(term_counts, stop_words_df)


def review_keywords(
    reviews: DataFrame, stop_words_df: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` terms by TF-IDF in each review's latest text, breaking ties by term ascending."""
    texts = create_snapshot(get_latest_review_texts(reviews))
    # Partition by review so that counting and ranking its terms need no further shuffle.
    partitioned = texts.rows.repartition(
        get_shuffle_partitions(reviews.sparkSession), "review_id"
    )
    words = text.split_words(col("review_str"))
    idf = (
        repartition_small_scan(texts.rows)
        .select(explode(array_distinct(words)).alias("term"))
        .groupBy("term")
        .agg(ln(lit(texts.n_rows + 1.0) / (count("*") + 1)).alias("rarity"))
    )
    tf = (
        partitioned.select("review_id", explode(words).alias("term"))
        .groupBy("review_id", "term")
        .count()
    )
    tf_with_idf = join_lookup(tf, _filter_valid_terms(idf, stop_words_df), ["term"])
    scores = tf_with_idf.select(
        "review_id", "term", (col("count") * col("rarity")).alias("score")
    )
    return top_n_per_group(
        scores, ["review_id"], [desc("score"), "term"], n, "place"
    ).drop("place")


def approx_frequent_terms(
    reviews: DataFrame, stop_words_df: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Return all terms with relative frequency of at least ``min_support``, and none below half of it.

    The counts come from a fixed-size sketch, so the long tail of rare terms is never shuffled.
    """
    error_bound = min_support / 4
    words = explode(text.split_words(col("review_str"))).alias("term")
    terms = _filter_valid_terms(
        repartition_small_scan(reviews.select("review_str")).select(words),
        stop_words_df,
    )
    term_counts = frequent_values(
        terms, col("term"), round(2 / min_support), error_bound
    )
    frequent_terms = term_counts.where(
        col("approx_count") >= col("n_rows") * (min_support - error_bound)
    )
    return frequent_terms.toDF("term", "approx_uses", "total_uses")


def keyword_rule_audit(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute confusion matrices for the keyword rule and two variants against manual labels.

    ``substring`` is the current rule, ``any_case`` ignores case, and ``token`` requires a whole-token match.
    """
    review_text = col("review_str")
    case_insensitive_match = text.contains_keyword(lower(review_text))
    rules = {
        "substring": text.contains_keyword(review_text),
        "any_case": case_insensitive_match,
        "token": case_insensitive_match
        & array_contains(text.split_words(review_text), text.POSITIVE_KEYWORD),
    }
    # Aggregate flags per ID before the join to avoid shuffling review text or duplicate rows.
    predictions = reviews.groupBy(
        "id_review", *(text.case_flag(rule).alias(name) for name, rule in rules.items())
    ).count()
    labeled = predictions.join(labels, "id_review", "left")

    def build_confusion_matrix(rule_name: str) -> Column:
        predicted = col(rule_name)
        actual = col("liked")
        conditions = {
            "n_flagged": predicted,
            "true_positive": predicted & actual,
            "false_positive": predicted & ~actual,
            "false_negative": ~predicted & actual,
            "true_negative": ~predicted & ~actual,
        }
        counts = (
            total(when(cond, col("count"))).alias(metric)
            for metric, cond in conditions.items()
        )
        return struct(lit(rule_name).alias("rule_name"), *counts)

    return labeled.agg(
        array(*map(build_confusion_matrix, rules)).alias("rules")
    ).select(inline("rules"))


def _filter_valid_terms(df: DataFrame, stop_words_df: DataFrame) -> DataFrame:
    """Keep rows whose ``term`` is neither empty nor in ``stop_words_df``, which can be of any size."""
    return join_lookup(df.where("term != ''"), stop_words_df, ["term"], "anti")
