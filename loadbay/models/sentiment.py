"""A sentiment classifier trained on hand-labelled reviews, intended to replace the keyword rule."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, lit, substring, when

from loadbay.analytics.reviews import get_latest_review_texts
from loadbay.functions.text import bool_to_int, keyword_flag
from loadbay.models.holdout import EvaluationResult, report_evaluation
from loadbay.operators.snapshots import create_snapshot
from loadbay.runtime import Location

TEST_ID_ENDINGS = ("0", "5")

_N_FEATURES = 1 << 17
_REGULARIZATION = 1e-3
_MAX_ITERATIONS = 30

# Merge each negation with the next word into one token, so that "not good" does not count as "good".
_TOKENIZE_SQL = r"""
SELECT *, regexp_extract_all(
    regexp_replace(lower(coalesce(review_str, '')), r"(?:\bnot|\bnever|\bno|n't)\s+", ' not_'),
    r"[\p{L}\p{N}_']+", 0) AS words
FROM __THIS__
"""


def train_sentiment(labelled: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts the boolean ``liked`` from the words in ``review_str``.

    The model takes raw text, and its size does not depend on the vocabulary.
    """
    stages = [
        SQLTransformer(statement=_TOKENIZE_SQL),
        HashingTF(
            inputCol="words", outputCol="present", numFeatures=_N_FEATURES, binary=True
        ),
        Normalizer(inputCol="present", outputCol="features"),
        LogisticRegression(
            family="binomial",
            regParam=_REGULARIZATION,
            maxIter=_MAX_ITERATIONS,
            standardization=False,
        ),
    ]
    return Pipeline(stages=stages).fit(
        labelled.withColumn("label", col("liked").cast("double"))
    )


def score_reviews(reviews: DataFrame, model_path: Location) -> DataFrame:
    """Score ``review_str`` with a saved model, adding ``probability`` and ``is_positive``."""
    model = PipelineModel.load(str(model_path))
    probability = vector_to_array("probability")[1]
    scored = model.transform(reviews).select(
        *reviews.columns, probability.alias("probability")
    )
    return scored.withColumn("is_positive", bool_to_int(col("probability") > 0.5))


def train_and_score_sentiment(
    reviews: DataFrame,
    labels: DataFrame,
    model_path: Location,
    report_dir: Location | None = None,
) -> EvaluationResult:
    """Train on the labelled reviews, save the model to a new path, and score every review.

    Reviews are deduplicated by id, keeping the latest text. Labelled ids ending in 0 or 5 are held
    out as a test set to compare the model's accuracy with the keyword rule's.
    """
    is_test = substring("review_id", -1, 1).isin(*TEST_ID_ENDINGS)
    split = (
        when(col("liked").isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    texts = create_snapshot(
        get_latest_review_texts(reviews)
        .join(labels.withColumnRenamed("id_review", "review_id"), "review_id", "left")
        .withColumns(
            {"data_split": split, "keyword_flag": keyword_flag(col("review_str"))}
        ),
        n_train=count_if(col("data_split") == "train"),
    )
    if texts.figures["n_train"]:
        train_sentiment(texts.rows.where("data_split = 'train'")).save(str(model_path))
        # A newly fitted model references the SparkSession, so send the reloaded model to tasks instead.
        scored = score_reviews(texts.rows, model_path)
    else:
        scored = texts.rows.withColumns(
            {"probability": lit(0.5), "is_positive": lit(0)}
        )

    def compute_accuracy(prediction_column: str) -> Column:
        is_correct = (col(prediction_column) == 1) == col("liked")
        return avg(when(col("data_split") == "test", is_correct.cast("int")))

    result = create_snapshot(
        scored.drop("review_str"),
        model=compute_accuracy("is_positive"),
        keyword=compute_accuracy("keyword_flag"),
    )
    return report_evaluation(
        result.rows.drop("liked"),
        "review_sentiment",
        report_dir,
        n_training_reviews=texts.figures["n_train"],
        test_accuracy=result.figures["model"],
        keyword_test_accuracy=result.figures["keyword"],
    )
