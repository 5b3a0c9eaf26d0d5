"""Tests for the quality classifier, using held-out accuracy and the explicit Gaussian density formula."""

from __future__ import annotations

import random

import numpy as np
import pytest

from firmvalue.llm import quality, queries
from firmvalue.llm.quality import (
    ClassDensity,
    QualityModel,
    fit_quality_model,
    filter_by_quality,
    text_statistics,
)
from tests.llm.corpus import (
    make_documents,
    clashing_columns_preserved,
    random_sentence,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    good = [random_sentence(rng, rng.randint(20, 300)) for _ in range(60)]
    # Synthetic low-quality texts: all caps, symbol-heavy or highly repetitive.
    bad = [
        variant
        for text in good[:10]
        for variant in (
            text.upper(),
            text.replace(" ", " ### "),
            text[:6] * 9 + " x" * 50,
        )
    ]
    labels = [(doc_id, int(doc_id < len(good))) for doc_id in range(90)] + [
        (None, 0),
        (0, None),
        (1, 7),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*enumerate(good + bad), (None, None)])
    )
    return fit_quality_model(
        docs, with_clashing_columns(table(spark, LABELS_SCHEMA, labels))
    )


def test_classifies_held_out_documents_accurately(spark, large):
    scores = queries.quality_scores(spark, large.path)
    held_out = (
        scores.where("held_out")
        .join(queries.read_table(spark, large.path, "labels"), "doc_id")
        .toPandas()
    )
    positive_rate = held_out.groupby("quality")["predicted"].mean()
    assert len(held_out) > 500 and positive_rate[1] > 0.99 and positive_rate[0] < 0.03


def test_held_out_labels_do_not_leak_into_training(spark, tiny, tmp_path):
    queries.read_table(spark, tiny.path, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flip_expr = "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    labels = queries.read_table(spark, tiny.path, "labels").selectExpr(
        "doc_id", flip_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    original, flipped = (
        queries.train_quality_model(spark, folder)
        for folder in (tiny.path, str(tmp_path))
    )
    assert np.allclose(original.bad.whitener, flipped.bad.whitener) and np.allclose(
        original.good.mean, flipped.good.mean
    )


def test_score_matches_two_class_gaussian_posterior():
    rng = np.random.default_rng(0)
    points, classes = rng.normal(size=(20, 3)), [
        (0.3, *rng.normal(size=(1, 3))),
        (0.7, np.zeros(3)),
    ]
    classes = [
        (prior, mean, np.cov(rng.normal(size=(3, 9)))) for prior, mean in classes
    ]
    bad_density, good_density = (
        prior
        / np.sqrt(np.linalg.det(covariance))
        * np.exp(
            -np.einsum(
                "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
            )
            / 2
        )
        for prior, mean, covariance in classes
    )
    model = QualityModel(*(ClassDensity.of(*parameters) for parameters in classes))
    assert np.allclose(
        model.probabilities(points), good_density / (bad_density + good_density)
    )


def test_text_statistics_match_hand_computed_values(spark):
    docs = make_documents(
        spark, [(1, "a b c"), (2, "a b c a b c\nÜBER #1"), (3, "c")]
    ).coalesce(1)
    actual = docs.select(text_statistics("text")).collect()[1][0]
    # The text has eight words totalling 12 characters; smoothing adds four ordinary words totalling 20.
    # Three words and one n-gram are repeats.
    assert np.exp(actual) == pytest.approx(
        [12, 32 / 12, 1 / 12 + 0.25, 1 / 12 + 0.25, 9 / 12 + 0.25, 11 / 12 + 0.25]
    )


def test_scoring_handles_edge_cases_and_uses_full_text(spark, model):
    clean_text = random_sentence(random.Random(9), 200)
    docs = make_documents(
        spark,
        enumerate(
            [
                None,
                "",
                " ",
                "x" * 2_000_000,
                clean_text,
                clean_text + " ### $$$" * 100_000,
            ]
        ),
    )
    scores = [row[0] for row in docs.select(model.score("text")).collect()]
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    assert scores[4] > 0.9 and scores[5] < 0.1


def test_filter_preserves_passing_rows_and_their_columns(spark, model):
    clean_text = random_sentence(random.Random(10), 100)
    docs = with_clashing_columns(
        make_documents(
            spark,
            [
                (1, clean_text),
                (1, clean_text),
                (None, clean_text),
                (2, clean_text.upper()),
            ],
        )
    )
    filtered_df = filter_by_quality(docs, model, 0.3)
    assert [row.doc_id for row in filtered_df.collect()] == [
        1,
        1,
        None,
    ] and clashing_columns_preserved(filtered_df)
    assert filter_by_quality(make_documents(spark, []), model, 0.3).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (2, 0)]])
def test_missing_or_identical_classes_score_one_half(spark, labels, caplog):
    docs = make_documents(spark, [(1, "same"), (2, "same")])
    score = fit_quality_model(docs, table(spark, LABELS_SCHEMA, labels)).score("text")
    assert [row[0] for row in docs.select(score).collect()] == pytest.approx([0.5, 0.5])
    assert ("every text scores 0.5" in caplog.text) == (len(labels) < 2)


def test_reloaded_model_produces_identical_scores(spark, model, tmp_path):
    features = model.good.mean + np.random.default_rng(1).normal(
        scale=0.01, size=(50, 6)
    )
    for name, original in {"fitted": model, "untrained": QualityModel()}.items():
        original.save(spark, f"{tmp_path}/{name}.json")
        loaded = QualityModel.load(spark, f"{tmp_path}/{name}.json")
        assert (
            loaded.probabilities(features).tolist()
            == original.probabilities(features).tolist()
        )


def test_broadcasting_labels_skips_unlabelled_texts_without_changing_model(
    spark, configure, monkeypatch
):
    rng = random.Random(11)
    docs = make_documents(
        spark, [(doc_id, random_sentence(rng, 30)) for doc_id in range(100)]
    )
    labels = table(spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(20)])
    processed_count = spark.sparkContext.accumulator(0)
    original_statistics = quality._statistics

    def spy_statistics(texts):
        processed_count.add(len(texts))
        return original_statistics(texts)

    monkeypatch.setattr(quality, "_statistics", spy_statistics)
    broadcast_model = fit_quality_model(docs, labels)
    assert processed_count.value == 20
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    shuffle_model = fit_quality_model(docs, labels)
    assert processed_count.value == 120 and np.allclose(
        broadcast_model.good.whitener, shuffle_model.good.whitener
    )
