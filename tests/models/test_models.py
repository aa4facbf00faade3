"""Model tests on holdout data, edge cases and empty input. Reviews and customers are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from loadbay.definitions import PURCHASES_SCHEMA
from loadbay.models import offers, queries, repeat_purchase, segments, sentiment, topics
from loadbay.sources.datasets import DATASETS, read_dataset
from tests.building import create_df, make_purchase
from tests.comparing import assert_same_rows, collect_rows

LAST_DAY = datetime(2022, 12, 31, 12)
MODELS = [
    queries.customer_segments,
    queries.learn_review_sentiment,
    queries.review_topics,
    queries.recommend_products,
    queries.predict_repeat_purchase,
]


def create_reviews_df(spark, texts):
    rows = [("7", text, str(i), LAST_DAY) for i, text in enumerate(texts)]
    return create_df(spark, DATASETS["movie_review"].schema, rows)


def create_purchases_df(spark, sales):
    """Create purchases from ``(customer, stock code, days ago)`` tuples, with one invoice per customer and day."""
    rows = [
        make_purchase(
            invoice_number=f"{customer}_{days_ago}",
            customer_id=customer,
            stock_code=code,
            invoice_date=LAST_DAY - timedelta(days=days_ago),
        )
        for customer, code, days_ago in sales
    ]
    return create_df(spark, PURCHASES_SCHEMA.schema, rows)


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("model", MODELS)
def test_edge_case_input_returns_one_row_per_key(spark, odd_dir, model):
    result_df = model(spark, odd_dir)
    keys = collect_rows(
        result_df.select(
            result_df.columns[: 2 if "offer_rank" in result_df.columns else 1]
        )
    )
    assert keys and len(set(keys)) == len(keys)
    assert not {(None,), ("",)} & set(keys)


def test_segment_inertia_does_not_exceed_monetary_quintile_baseline(spark, data_root):
    customers = queries.customer_segments(spark, str(data_root / "sf0.01")).toPandas()
    features = np.log1p(
        customers[["recency_days", "frequency", "monetary"]].astype(float).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = customers.segment.to_numpy()
    quintiles = features[:, 2].argsort().argsort() * 5 // len(features)

    def squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert set(clusters) == set(range(5))
    assert (squared_distances(clusters).argmin(axis=1) == clusters).mean() >= 0.95
    indices = np.arange(len(features))
    assert (
        squared_distances(clusters)[indices, clusters].sum()
        <= squared_distances(quintiles)[indices, quintiles].sum()
    )


def test_segments_recover_synthetic_clusters(spark):
    purchase_patterns = [(400, 1), (0, 2), (150, 8), (20, 30), (0, 120)]
    sales = [
        (f"{group}_{member}", "A", recency_days + day)
        for group, (recency_days, n_days) in enumerate(purchase_patterns)
        for member in range(8)
        for day in range(n_days)
    ]
    segments_df = segments.customer_segments(
        create_purchases_df(spark, [*sales, (None, "A", 0), ("", "A", 0)])
    )
    expected = [
        (f"{group}_{member}", group) for group in range(5) for member in range(8)
    ]
    assert_same_rows(segments_df.select("customer_id", "segment"), expected)


def test_sentiment_beats_keyword_baseline_without_label_leakage(
    spark, data_root, tmp_path
):
    reviews_df, labels_df = (
        read_dataset(spark, data_root / "sf0.01", n)
        for n in ("movie_review", "review_label")
    )
    result = sentiment.train_and_score_sentiment(
        reviews_df, labels_df, tmp_path / "model"
    )
    assert result.metrics["test_accuracy"] >= 0.72
    assert result.metrics["test_accuracy"] > result.metrics["keyword_test_accuracy"]

    flipped_labels_df = labels_df.withColumn(
        "liked", col("liked") != col("id_review").rlike("[05]$")
    )
    retrained = sentiment.train_and_score_sentiment(
        reviews_df, flipped_labels_df, tmp_path / "again"
    )
    expected, actual = (
        dict(collect_rows(run.rows.select("review_id", "probability")))
        for run in (result, retrained)
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_saved_model_scores_new_reviews(spark, tmp_path):
    texts = ["a good film", "not good at all", "really good", "it was not good"] * 10
    labelled_df = create_reviews_df(spark, texts).withColumn(
        "liked", ~col("review_str").contains("not")
    )
    sentiment.train_sentiment(labelled_df).save(str(tmp_path / "model"))
    unseen_df = create_reviews_df(spark, ["So GOOD", "So not good", None, ""])
    scored_df = sentiment.score_reviews(unseen_df, tmp_path / "model")
    rows = sorted(
        collect_rows(scored_df.select("id_review", "is_positive", "probability"))
    )
    assert [row[1] for row in rows[:2]] == [1, 0]
    assert rows[2][2] == rows[3][2]


@pytest.mark.parametrize("liked", [True, False])
def test_single_class_labels_yield_constant_predictions(spark, tmp_path, liked):
    labels_df = create_df(
        spark, DATASETS["review_label"].schema, [("1", liked), ("2", liked)]
    )
    result = sentiment.train_and_score_sentiment(
        create_reviews_df(spark, ["a", "b", "", "c"]), labels_df, tmp_path / "m"
    )
    assert_same_rows(
        result.rows.select("probability", "is_positive"),
        [(float(liked), int(liked))] * 4,
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(6)
    vocabularies = [
        [f"{topic}{a}{b}" for a in "abcdefghij" for b in "abcdefghij"]
        for topic in ("space", "court")
    ]
    texts = [
        " ".join(["The film", *rng.choices(vocabularies[i % 2], k=12)])
        for i in range(600)
    ] + ["the", ""]
    topics_df = topics.review_topics(
        create_reviews_df(spark, texts), ["the"], n_topics=2
    )
    rows = {int(review_id): rest for review_id, *rest in collect_rows(topics_df)}
    assert rows.pop(600) == rows.pop(601) == [None, None, None]
    assert all(
        sum(distribution) == pytest.approx(1) for _, _, distribution in rows.values()
    )
    match_counts = Counter(
        review_id % 2 == topic for review_id, (topic, _, _) in rows.items()
    )
    assert max(match_counts.values()) >= 0.95 * len(rows)


def test_every_review_with_a_non_stop_word_has_a_topic_distribution(spark):
    texts = ["the film"] * 30 + [
        "zyzzyva quixotry",
        "!!!",
        "1984",
        "The,",
        "  the\tTHE ",
    ]
    topics_df = topics.review_topics(
        create_reviews_df(spark, texts), ["the"], n_topics=2, n_features=64
    )
    distributions = {
        int(review_id): distribution
        for review_id, _, _, distribution in collect_rows(topics_df)
    }
    assert distributions.pop(len(texts) - 1) is None
    assert [
        sum(distribution) for distribution in distributions.values()
    ] == pytest.approx([1] * (len(texts) - 1))


def test_recommendations_beat_best_seller_baseline_on_sample_data(spark, data_root):
    metrics = offers.recommend_products(
        read_dataset(spark, data_root / "sf0.1", "user_purchase")
    ).metrics
    assert metrics["hit_rate"] > 1.3 * metrics["best_seller_hit_rate"]


def test_recommendations_beat_best_seller_baseline_on_holdout_period(spark):
    rng = random.Random(7)
    sales = [
        ("anchor", "p0_0", 0),
        *(("collector", f"p{a}_{b}", 100) for a in range(12) for b in range(6)),
    ]
    for customer in range(150):
        preferred_codes = [f"p{customer % 12}_{i}" for i in range(6)]
        rng.shuffle(preferred_codes)
        sales += [(f"c{customer}", code, 200) for code in preferred_codes[:4]] + [
            (f"c{customer}", preferred_codes[4], 89)
        ]
    sales.remove(("collector", "p3_3", 100))
    result = offers.recommend_products(create_purchases_df(spark, sales))

    recommendations = defaultdict(list)
    for customer, _, code in sorted(collect_rows(result.rows)):
        recommendations[customer].append(code)
    assert recommendations.pop("collector") == ["p3_3"]
    assert len(recommendations) == 150 and all(
        len(set(codes)) == 10 for codes in recommendations.values()
    )
    assert not any(
        code in recommendations.get(customer, ())
        for customer, code, days_ago in sales
        if days_ago >= 90
    )
    hits = sum(
        code in recommendations.get(customer, ())
        for customer, code, days_ago in sales
        if days_ago < 90
    )
    assert result.metrics["hit_rate"] == pytest.approx(hits / 150)
    assert (
        result.metrics["hit_rate"] > 0.9 > 0.3 > result.metrics["best_seller_hit_rate"]
    )


def test_repeat_purchase_model_separates_regular_and_churned_customers(spark):
    rng = random.Random(9)
    sales = [
        ("only_in_held_out_days", "A", 0),
        (None, "A", 100),
        ("once", "A", 90),
        ("once", None, 90),
    ]
    for customer in range(40):
        sales += [
            (f"regular{customer}", "A", days_ago)
            for days_ago in range(rng.randrange(30), 600, 45)
        ]
        sales += [(f"gone{customer}", "A", rng.randrange(200, 600)) for _ in range(3)]
    result = repeat_purchase.predict_repeat_purchase(create_purchases_df(spark, sales))
    rows = {customer: rest for customer, *rest in collect_rows(result.rows)}
    assert rows.pop("once")[0] is False and len(rows) == 80
    for customer, (bought_again, probability) in rows.items():
        assert bought_again == (probability > 0.5) == customer.startswith("regular")


def test_repeat_purchase_model_ranks_customers_without_holdout_leakage(
    spark, data_root
):
    purchases_df = read_dataset(spark, data_root / "sf0.01", "user_purchase")
    result = repeat_purchase.predict_repeat_purchase(purchases_df)
    rows = result.rows.toPandas()
    positive_scores, negative_scores = (
        rows.probability[rows.bought_again == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.75
    assert result.metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert rows.probability.mean() == pytest.approx(rows.bought_again.mean(), abs=0.15)

    max_invoice_date = (
        purchases_df.where("quantity > 0 AND customer_id != ''")
        .agg(F.max("invoice_date"))
        .first()[0]
    )
    is_holdout = (
        datediff(lit(max_invoice_date.date()), col("invoice_date").cast("date")) < 90
    )
    masked_df = purchases_df.withColumn(
        "customer_id", when(is_holdout, "someone").otherwise(col("customer_id"))
    )
    masked_predictions_df = repeat_purchase.predict_repeat_purchase(masked_df).rows
    score_columns = ["customer_id", F.round("probability", 8)]
    assert_same_rows(
        masked_predictions_df.select(score_columns),
        collect_rows(result.rows.select(score_columns)),
    )
