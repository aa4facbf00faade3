"""Entry points that train the models on the datasets in a data directory. Metrics are saved as reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.models import offers, repeat_purchase, segments, sentiment, topics
from loadbay.runtime import fresh_folder
from loadbay.sources.datasets import read_dataset, read_stop_words


def learn_review_sentiment(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on the hand-labelled reviews, save it, and score all reviews."""
    reviews = read_dataset(spark, data_dir, "movie_review")
    labels = read_dataset(spark, data_dir, "review_label")
    model_path = model_path or fresh_folder(spark, "sentiment_model")
    return sentiment.train_and_score_sentiment(reviews, labels, model_path).rows


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and return each review's topic distribution."""
    reviews = read_dataset(spark, data_dir, "movie_review")
    return topics.review_topics(reviews, read_stop_words(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(read_dataset(spark, data_dir, "user_purchase"))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each customer that they have not bought yet."""
    return offers.recommend_products(
        read_dataset(spark, data_dir, "user_purchase")
    ).rows


def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of buying again within 90 days."""
    purchases = read_dataset(spark, data_dir, "user_purchase")
    return repeat_purchase.predict_repeat_purchase(purchases).rows
