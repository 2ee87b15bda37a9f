"""A quality classifier: regularised quadratic discriminant analysis over document statistics."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tillhouse.llm.corpus import coalesce_text
from tillhouse.llm.tasks import materialize_and_free_shuffles
from tillhouse.llm.text_statistics import (
    STATISTICS,
    build_char_class_table,
    text_statistics,
)


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian density, weighted by the class prior."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        """Precompute the inverse Cholesky factor so a Mahalanobis distance needs only one matrix product."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), math.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = np.einsum("ij,kj->ik", features - self.mean, self.inverse_factor)
        return self.log_scale - np.square(whitened).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier defined by the class densities of bad and good documents."""

    bad: ClassDensity
    good: ClassDensity

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row; 0 for a text without words."""
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        # Gaussian tails are overconfident. Tempering preserves the ranking and keeps scores from rounding to 1.
        tempered = 4 * np.arcsinh(log_odds / 4)
        return np.where(features[:, 0] > 0, 1 / (1 + np.exp(-tempered)), 0.0)

    def score(self, features: Column) -> Column:
        """Return the probability of the good class for a feature column from `document_statistics`."""

        @arrow_udf("double")
        def predict_probability(batch: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_feature_matrix(batch)))

        return predict_probability(features)


def document_statistics(text: Column) -> Column:
    """Return an array column of statistics computed over each full text. Null text is treated as empty."""

    @arrow_udf("array<double>")
    def compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        char_classes = build_char_class_table()
        for batch in batches:
            yield pa.array(
                [text_statistics(raw.as_py(), char_classes) for raw in batch],
                pa.list_(pa.float64()),
            )

    return compute_statistics(coalesce_text(text).cast("binary"))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    cutoff: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    carry: Column | None = None,
) -> DataFrame:
    """Train on the labelled documents and return `doc_id, score, predicted` for every row.

    `labels` has `id_col` and `label_col` (1 for good, 0 for bad). `score` is the probability of
    class 1 and depends only on the text; `predicted` is 1 when `score >= cutoff`. `carry` is an
    optional passthrough column. Features are computed once per text, and the text is never shuffled.

    Text that is null or has no words scores 0. Null labels and labels with no matching document are
    ignored. If an id has several labels, the minimum is used. Rows with null ids and duplicate rows
    are scored normally. Empty input returns an empty result.
    """
    carry_cols = [] if carry is None else [carry.alias("carry")]
    features = document_statistics(docs[text_col]).alias("statistics")
    features_df = materialize_and_free_shuffles(
        docs.select(docs[id_col].cast("long").alias("doc_id"), features, *carry_cols)
    )
    typed_labels = labels.select(
        labels[id_col].cast("long").alias("doc_id"),
        labels[label_col].cast("int").alias("label"),
    )
    deduped_labels = (
        typed_labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    model = fit_quality_model(
        features_df.select("doc_id", "statistics").join(deduped_labels, "doc_id")
    )
    scored_df = features_df.withColumn("score", model.score(col("statistics")))
    predicted = (col("score") >= cutoff).cast("int").alias("predicted")
    return scored_df.select("doc_id", "score", predicted, *features_df.columns[2:])


def fit_quality_model(
    training_df: DataFrame, pooling: float = 0.02, shrinkage: float = 0.02
) -> QualityModel:
    """Fit the model on all `statistics, label` rows; tasks emit only sufficient statistics.

    As in Friedman, "Regularized Discriminant Analysis" (1989), each class covariance is shrunk towards
    the overall covariance by `pooling`, and towards the diagonal of that matrix by `shrinkage`. Classes
    with few examples are regularised more strongly. If either class has no examples, every text with
    words is scored from the smoothed prior of the good class.
    """
    moments = _class_moments(training_df)
    class_counts = moments[:, 0, 0]
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    identity = np.eye(len(STATISTICS))
    if not class_counts.all():
        return QualityModel(
            *(ClassDensity.of(identity[0], identity, prior) for prior in priors)
        )
    _, overall_covariance = _mean_and_covariance(moments.sum(axis=0))
    diagonal = identity * (overall_covariance + 1e-4)
    densities = []
    for class_moments, count, prior in zip(moments, class_counts, priors):
        mean, covariance = _mean_and_covariance(class_moments)
        for target, weight in ((overall_covariance, pooling), (diagonal, shrinkage)):
            weight = max(weight, 2 / (count + 2))
            covariance = (1 - weight) * covariance + weight * target
        densities.append(ClassDensity.of(mean, covariance, prior))
    return QualityModel(*densities)


def _class_moments(training_df: DataFrame) -> np.ndarray:
    """Return the sum of the outer products of the (1, statistics) vectors for each class."""
    dim = len(STATISTICS) + 1

    def sum_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, dim, dim))
        for batch in batches:
            features = np.insert(_to_feature_matrix(batch["statistics"]), 0, 1, axis=1)
            labels = batch["label"].to_numpy()
            for label in (0, 1):
                sums[label] += features[labels == label].T @ features[labels == label]
        yield pa.record_batch({"cell": np.arange(sums.size), "amount": sums.ravel()})

    non_empty_df = training_df.filter(col("statistics")[0] > 0).select(
        "statistics", "label"
    )
    moments = np.zeros((2, dim, dim))
    for index, total in (
        non_empty_df.mapInArrow(sum_partition_moments, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
        .collect()
    ):
        moments.flat[index] = total
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _to_feature_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, len(STATISTICS))
