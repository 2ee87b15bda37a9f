"""Test that the recommender does not broadcast large intermediate results through the driver."""

import re

from tests.support.plans import physical_plan, capture_parquet_writes
from tillhouse.models.recommendations import recommend
from tillhouse.scratch import materialize


def test_candidates_and_centroids_are_never_broadcast(spark, monkeypatch):
    purchases_df = materialize(
        spark.range(300).selectExpr(
            "id % 50 AS customer_id", "string(id % 37) AS stock_code"
        )
    )
    written_dfs = capture_parquet_writes(monkeypatch)
    recommendations_df = recommend(purchases_df)
    assert not re.search(
        r"BroadcastHashJoin \[entry", physical_plan(recommendations_df)
    )
    comparison_plans = [
        physical_plan(df) for df in written_dfs if "owned" in df.columns
    ]
    assert comparison_plans and not any(
        re.search(r"BroadcastHashJoin \[stock_code", plan) for plan in comparison_plans
    )
    assert recommendations_df.count() == 500
