import shutil

import numpy as np
import pytest
from pyspark.sql.functions import expr

from loadbay.llm import queries
from loadbay.llm.quality import (
    TrainingConfig,
    _extract_sparse_features,
    fit_quality_model,
    fit_ftrl_proximal,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def generate_spam(seed):
    """Generate synthetic spam: uppercase words, each followed by exclamation marks."""
    return " ".join(f"{word.upper()}!!" for word in generate_text(seed, 80).split())


def test_held_out_accuracy(spark, data_root):
    data_dir = data_root / "sf0.01"
    scores_df = queries.quality_scores(spark, data_dir)
    held_out_df = scores_df.where("held_out").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    predictions = collect_rows(held_out_df.select("quality", "predicted"))
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for quality, predicted in predictions
                    if quality == label
                ]
            )
            >= 0.9
        )


def test_scores_edge_case_rows_and_tolerates_invalid_labels(spark):
    rows = [
        (i, generate_spam(i) if i % 4 == 0 else generate_text(i, 80))
        for i in range(200)
    ]
    rows += [
        rows[1],
        (None, "no id"),
        (500, generate_text(1, 300_000)),
    ] + make_edge_case_rows()
    labels = [(i, int(i % 4 != 0)) for i in range(100)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9999, 0),
        (1000, 1),
    ]
    df = documents(spark, rows)
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    model = fit_quality_model(df, labels_df)

    scored_df = model.scored(df)
    assert scored_df.columns == df.columns and scored_df.count() == len(rows)
    scores = dict(collect_rows(scored_df.select("doc_id", "score")))
    assert all(0 <= score <= 1 for score in scores.values())
    assert all((scores[i] >= 0.3) == (i % 4 != 0) for i in range(100, 200))
    assert scores[1000] == scores[1001] == scores[1002]
    accepted = collect_rows(model.accepted(df, 0.3).select("doc_id").distinct())
    assert {doc_id for (doc_id,) in accepted} == {
        doc_id for doc_id, score in scores.items() if score >= 0.3
    }

    retrained_model = fit_quality_model(
        documents(spark, rows[::-1], partitions=5), labels_df
    )
    assert dict(zip(retrained_model.features, retrained_model.weights)) == dict(
        zip(model.features, model.weights)
    )
    row_limited_model = fit_quality_model(
        df, labels_df, training=TrainingConfig(max_rows=5)
    )
    assert 0 < len(row_limited_model.features) < len(model.features)


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    df = documents(spark, rows)
    model = fit_quality_model(df, spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_rows(model.scored(df).select("score")) == [(0.5,)] * len(rows)


def test_single_ftrl_update_matches_manual_calculation():
    config = TrainingConfig(
        feature_bits=2, epochs=1, alpha=0.5, beta=1.0, l1=0.1, l2=1.0
    )
    weights = fit_ftrl_proximal(
        [(np.array([0, 3]), np.array([1.0, 0.1]))], np.array([1.0]), config
    )
    assert weights.tolist() == pytest.approx(
        [(0.5 - 0.1) / ((1 + 0.5) / 0.5 + 1), 0, 0, 0]
    )


def reference_ftrl(examples, labels, config, seed):
    """Fit FTRL-Proximal weights on dense vectors, following the original paper."""
    z, n, rng = (
        np.zeros(examples.shape[1]),
        np.zeros(examples.shape[1]),
        np.random.default_rng(seed),
    )

    def compute_weights():
        denominator = (config.beta + np.sqrt(n)) / config.alpha + config.l2
        return np.where(
            np.abs(z) <= config.l1, 0, -(z - np.sign(z) * config.l1) / denominator
        )

    for i in (i for _ in range(config.epochs) for i in rng.permutation(len(labels))):
        gradient = (
            1 / (1 + np.exp(-examples[i] @ compute_weights())) - labels[i]
        ) * examples[i]
        z += (
            gradient
            - (np.sqrt(n + gradient**2) - np.sqrt(n)) / config.alpha * compute_weights()
        )
        n += gradient**2
    return compute_weights()


def test_scores_match_dense_reference_model(spark):
    config = TrainingConfig(n_shards=3, feature_bits=10)
    rows = [
        (i, generate_spam(i) if i % 3 == 0 else generate_text(i, 60)) for i in range(90)
    ]
    labels = [(i, int(i % 3 != 0)) for i in range(60)]
    dense_features = np.array(
        [
            np.bincount(*_extract_sparse_features(text.encode(), config), 2**10)
            for _, text in rows
        ]
    )
    weights = np.mean(
        [
            reference_ftrl(dense_features, [y for _, y in labels], config, seed)
            for seed in range(3)
        ],
        axis=0,
    )

    df = documents(spark, rows)
    scored_df = fit_quality_model(
        df, spark.createDataFrame(labels, LABELS_SCHEMA), training=config
    ).scored(df)
    scores = [
        score for _, score in sorted(collect_rows(scored_df.select("doc_id", "score")))
    ]
    assert scores == pytest.approx(1 / (1 + np.exp(-dense_features @ weights)))


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/documents.parquet", tmp_path)
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = queries.read_table(spark, small_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(
        queries.quality_scores(spark, tmp_path),
        collect_rows(queries.quality_scores(spark, small_dir)),
    )
