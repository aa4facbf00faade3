"""Topic modelling of reviews using latent Dirichlet allocation (LDA) over hashed words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    explode,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    unwrap_udt,
)

from loadbay.analytics.reviews import get_latest_review_texts
from loadbay.functions.text import is_term, remove_stop_words, split_words
from loadbay.operators.joins import join_lookup
from loadbay.operators.ordering import top_n_per_group
from loadbay.operators.rows import derive_once, repartition_small_scan
from loadbay.operators.snapshots import materialize, create_snapshot

N_TOPIC_WORDS = 8

# Weight of a word that appears in every review. Rare words are capped at a weight of about 1.
_MIN_WEIGHT = 0.01
_FULL_WEIGHT_IDF = 4.0
_N_BATCHES = 20
_SUBSAMPLING_RATE = 0.25
_SEED = 11


def review_topics(
    reviews: DataFrame,
    stop_words: Sequence[str],
    n_topics: int = 8,
    n_features: int = 2**16,
) -> DataFrame:
    """Return each review id's ``topic_mix``, which sums to 1, with its dominant ``topic`` and ``topic_words``.

    Uses all tokens except stop words from the latest text of each id. Words are hashed into ``n_features``
    buckets, so the model size is fixed and no word is out of vocabulary. Common words such as "film" do not
    distinguish topics and are down-weighted. Only reviews with no remaining tokens get nulls.
    """
    tokenized = repartition_small_scan(
        materialize(get_latest_review_texts(reviews))
    ).withColumn("tokens", split_words(col("review_str")))
    # Strip leading and trailing punctuation, but keep punctuation-only tokens as words.
    strip_pattern = r"\A[^\p{L}\p{N}]*+(.*[\p{L}\p{N}])[^\p{L}\p{N}]*+\z"
    words = transform(
        remove_stop_words("tokens", ["", *stop_words]),
        lambda word: regexp_replace(word, strip_pattern, "$1"),
    )
    texts = create_snapshot(
        tokenized.select("review_id", words.alias("words")),
        n_words=F.sum(size("words")),
    )
    empty_reviews = texts.rows.where(size("words") == 0).selectExpr(
        "review_id",
        "CAST(NULL AS int) AS topic",
        "CAST(NULL AS array<string>) AS topic_words",
        "CAST(NULL AS array<double>) AS topic_mix",
    )
    if not texts.figures["n_words"]:
        return empty_reviews

    hashing_tf = HashingTF(inputCol="words", outputCol="counts", numFeatures=n_features)
    counts = hashing_tf.transform(texts.rows.where(size("words") > 0)).drop("words")
    scaled_idf = (
        IDF(inputCol="counts", outputCol="features").fit(counts).idf.toArray()
        / _FULL_WEIGHT_IDF
    )
    weights = Vectors.dense(scaled_idf.clip(0, 1) ** 2 + _MIN_WEIGHT)
    weighted = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    ).transform(counts)
    model = LDA(
        k=n_topics,
        maxIter=_N_BATCHES,
        subsamplingRate=_SUBSAMPLING_RATE,
        learningOffset=1.0,
        optimizeDocConcentration=False,
        seed=_SEED,
    ).fit(weighted)

    scored = derive_once(
        model.transform(weighted), {"topic_mix": vector_to_array("topicDistribution")}
    )
    scored = scored.withColumn(
        "topic", array_position("topic_mix", array_max("topic_mix")).cast("int") - 1
    )
    with_topic_words = join_lookup(
        scored,
        _get_top_topic_words(model, hashing_tf, texts.rows, stop_words),
        ["topic"],
        "left",
    )
    return with_topic_words.select(*empty_reviews.columns).union(empty_reviews)


def _get_top_topic_words(
    model: LDAModel, hashing_tf: HashingTF, texts: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Return each topic's highest-weighted features, labelled with the most frequent word in each hash bucket."""
    words = texts.select(explode("words").alias("word")).where(
        is_term("word", stop_words)
    )
    hashed = hashing_tf.transform(
        words.groupBy("word").count().withColumn("words", array("word"))
    )
    feature = unwrap_udt("counts")["indices"][0].alias("feature")
    feature_words = hashed.groupBy(feature).agg(
        F.max(struct("count", "word"))["word"].alias("word")
    )
    topics = model.describeTopics(2 * N_TOPIC_WORDS)
    top_features = topics.select(
        "topic", posexplode("termIndices").alias("place", "feature")
    )
    topic_words = feature_words.join(broadcast(top_features), "feature")
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"].alias(
        "topic_words"
    )
    return (
        top_n_per_group(topic_words, ["topic"], ["place"], N_TOPIC_WORDS, "rank")
        .groupBy("topic")
        .agg(sorted_words)
    )
