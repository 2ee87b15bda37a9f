"""Predict each customer's repeat purchase probability with logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from tillhouse.analytics.timeline import daily_customer_activity, get_lookback_date
from tillhouse.scratch import materialize


def score_repeat_purchases(
    sales: DataFrame, is_test: Column, horizon_days: int = 90
) -> DataFrame:
    """Return `customer_id, is_test, bought_again, score` for customers with a purchase by the cutoff.

    The cutoff is `horizon_days` before the last sale, and features use only sales on or before it.
    `is_test` is a predicate on `customer_id`; the model is trained only on customers where it is false.
    """
    activity = materialize(daily_customer_activity(sales))
    customers = materialize(
        _build_features_and_labels(
            activity, get_lookback_date(activity, horizon_days), horizon_days
        ).withColumn("is_test", is_test)
    ).withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("bought_again").cast("double"),
        }
    )

    training = customers.filter(~col("is_test"))
    num_examples, num_positives = training.agg(
        count("*"), count_if("bought_again")
    ).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training)
        scored = model.transform(customers).withColumn(
            "score", vector_to_array(col("probability"))[1]
        )
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed positive rate.
        scored = customers.withColumn(
            "score", lit((num_positives + 1) / (num_examples + 2))
        )
    return scored.select("customer_id", "is_test", "bought_again", "score")


def _build_features_and_labels(
    activity: DataFrame, cutoff: Column, horizon_days: int
) -> DataFrame:
    age_days = datediff(cutoff, "full_date")

    def mask_to_history(value: Column, lookback_days: int | None = None) -> Column:
        return when(
            (
                age_days >= 0
                if lookback_days is None
                else age_days.between(0, lookback_days - 1)
            ),
            value,
        )

    invoices = col("invoices")
    features = [
        F.min(mask_to_history(age_days)),
        F.max(mask_to_history(age_days)),
        F.sum(mask_to_history(col("revenue"))),
        F.sum(mask_to_history(invoices)),
        F.sum(mask_to_history(invoices, lookback_days=horizon_days)),
        F.sum(mask_to_history(invoices, lookback_days=3 * horizon_days)),
    ]
    log_features = array(*(log1p(coalesce(feature, lit(0))) for feature in features))
    return (
        activity.groupBy("customer_id")
        .agg(
            log_features.alias("features"),
            F.max(age_days < 0).alias("bought_again"),
            F.max(age_days).alias("tenure"),
        )
        .filter(col("tenure") >= 0)
        .drop("tenure")
    )
