import zlib

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_parquet_rows,
    make_partitioned_df,
)
from tillhouse.llm import queries
from tillhouse.llm.quality import ClassDensity, fit_quality_model, score_quality
from tillhouse.llm.text_statistics import STATISTICS

LABEL_SCHEMA = "doc_id long, quality int"


def test_log_density_from_cached_factor_matches_gaussian_formula():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5, 4))
    mean = rng.normal(size=4)
    covariance = np.cov(rng.normal(size=(4, 30)))
    squared_mahalanobis = np.einsum(
        "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
    )
    expected = (
        np.log(0.25) - (np.linalg.slogdet(covariance)[1] + squared_mahalanobis) / 2
    )
    assert ClassDensity.of(mean, covariance, 0.25).log_density(points) == pytest.approx(
        expected
    )


def test_separates_classes_with_equal_means_by_variance(spark):
    labels = np.arange(2000) % 2
    features = 20 + np.random.default_rng(0).normal(size=(2000, len(STATISTICS))) * (
        3 - 2 * labels[:, None]
    )
    training_data = make_partitioned_df(
        spark,
        zip(features[:1000].tolist(), labels.tolist()),
        "statistics array<double>, label int",
    )
    predicted = fit_quality_model(training_data).probabilities(features[1000:]) > 0.5
    assert (predicted == labels[1000:]).mean() > 0.98


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1
        for row in scores.values()
    )
    assert not any(
        scores[row.doc_id].held_out
        for row in queries.training_labels(spark, data_dir).collect()
    )
    held_out_labels = [
        (doc_id, label)
        for doc_id, label in read_parquet_rows(data_dir, "labels", "doc_id", "quality")
        if scores[doc_id].held_out
    ]
    for target_label in (0, 1):
        assert (
            np.mean(
                [
                    scores[doc_id].predicted == label
                    for doc_id, label in held_out_labels
                    if label == target_label
                ]
            )
            >= 0.95
        )


def test_edge_case_rows_and_labels(spark):
    # The all-caps spam texts are synthetic test data.
    good_rows = [(100 + i, random_text(50, i)) for i in range(5)]
    spam_rows = [(200 + i, "BUY!! " * (40 + i)) for i in range(5)]
    labels = (
        [(doc_id, 1) for doc_id, _ in good_rows[1:]]
        + [(doc_id, 0) for doc_id, _ in spam_rows[1:]]
        + [(201, 1), (1, 1), (2, None), (None, 0)]
    )
    actual = score_quality(
        make_documents_df(spark, EDGE_CASE_ROWS + good_rows + spam_rows),
        make_partitioned_df(spark, labels, LABEL_SCHEMA),
    ).collect()
    scores = {row.doc_id: row.score for row in actual}
    assert len(actual) == len(EDGE_CASE_ROWS) + 10 and all(
        0 <= row.score <= 1 for row in actual
    )
    assert (
        scores[1] == scores[2] == scores[3] == 0
        and scores[100] > 0.9
        and scores[200] < 0.1
    )


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark):
    scores = score_quality(
        make_documents_df(spark, [(1, "a b"), (2, "c"), (3, "D!")]),
        make_partitioned_df(spark, [(1, 1), (2, 1)], LABEL_SCHEMA),
    )
    assert [row.score for row in scores.collect()] == pytest.approx(
        [0.75] * 3, abs=0.01
    )


def test_empty_input(spark):
    assert (
        score_quality(
            make_documents_df(spark, []), make_partitioned_df(spark, [], LABEL_SCHEMA)
        ).collect()
        == []
    )
