"""Test physical plan structure and how evenly skewed keys are distributed across tasks."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support.rows import LEDGER, make_df, make_landing_row, write_dataset
from tillhouse.analytics import returns
from tillhouse.operators.joins import lookup_join, salted_lookup_join
from tillhouse.plans.cleaning import returned_item_rows, valid_rows
from tillhouse.plans.load_reports import overlapping_sheets, count_sheet_overlaps
from tillhouse.plans.star import flatten
from tillhouse.queries import cleaning, estimates, inputs, quality, reports, tables
from tillhouse.scratch import materialize
from tillhouse.session import session_settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "40",
}


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_join_key_is_split_even_between_two_aggregations(spark, how):
    skewed_df = spark.range(300_000, numPartitions=20).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "id"
    )
    with session_settings(spark, NO_BROADCASTS | SMALL_PARTITIONS):
        joined_df = lookup_join(
            skewed_df,
            skewed_df.groupBy("key").count().filter("count > 0"),
            ["key"],
            how,
        )
        partition_stats_df = joined_df.groupBy("key", spark_partition_id()).agg(
            count("*"), F.max("id")
        )
        sizes = [row[2] for row in partition_stats_df.collect()]
    assert sum(sizes) == 300_000 and max(sizes) <= 10_000


@pytest.mark.parametrize(
    "how, expected", [("inner", 20_000), ("left", 30_000), ("left_semi", 20_000)]
)
def test_salting_splits_a_hot_key_of_any_size(spark, how, expected):
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(30_000).filter("id = 0 OR id % 3 = 1").toDF("key")
    with session_settings(
        spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_lookup_join(skewed_df, lookup_df, ["key"], ["id"], how)
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == expected and max(sizes) < expected / 6


@pytest.mark.parametrize(
    "query",
    [
        reports.monthly_revenue,
        reports.monthly_arpu,
        reports.monthly_new_customers,
        reports.monthly_retention,
        reports.cohort_retention,
        reports.revenue_calendar_rollup,
        estimates.approx_invoice_value_quantiles,
        tables.dim_dates,
    ],
)
def test_reports_scan_once_parse_once_and_stay_in_the_jvm(spark, data_root, query):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(query(spark, data_root / "sf0.001"))
    (scan,) = re.findall("FileScan.*", plan)
    assert "IsNotNull(customer_id)" in scan and "_source_file" not in scan
    assert plan.count("RLIKE") == 4
    assert not re.search("Python|Arrow|SortAggregate|Expand", plan)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.sheet_overlap,
        tables.fact_transactions,
        quality.build_reconciliation,
        reports.customer_rfm,
        reports.daily_trailing_metrics,
        reports.product_pairs,
        reports.top_products_by_month,
    ],
)
def test_plans_need_no_broadcast_cross_join_or_global_window(spark, data_root, query):
    with session_settings(spark, NO_BROADCASTS):
        plan = executed_plan(query(spark, data_root / "sf0.001"))
    assert not re.search("Broadcast|CartesianProduct", plan)
    assert "Window" not in plan or "SinglePartition" not in plan


def partition_sizes(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_filter_on_flattened_star_schema_is_pushed_down_to_scans(spark, tmp_path):
    marts = inputs.build_marts(spark, write_dataset(tmp_path, invoice_raw=LEDGER))
    flat_df = flatten({name: materialize(df) for name, df in marts.items()})
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert (
            executed_plan(flat_df.filter("customer_id = 1")).count(
                "EqualTo(customer_id,1)"
            )
            == 2
        )


def test_sheet_pairs_for_heavily_duplicated_row_are_balanced_across_partitions(spark):
    valid_df = valid_rows(
        make_df(spark, [make_landing_row(source_sheet=str(n)) for n in range(2000)])
    )
    sizes = partition_sizes(count_sheet_overlaps(valid_df))
    assert sum(sizes) == 2000 * 1999 // 2 and max(sizes) < sum(sizes) / 6
    assert (
        overlapping_sheets(valid_df.filter("int(source_sheet) < 200")).count()
        == 200 * 199 // 2
    )


def test_candidate_purchases_for_skewed_return_are_balanced_across_partitions(
    spark, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        returns, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    rows = [make_landing_row(invoice=f"{n:04}") for n in range(8000)] + [
        make_landing_row(invoice="C1", quantity="-1")
    ]
    with session_settings(
        spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}
    ):
        matched_df = returns.match_returns(
            valid_rows(make_df(spark, rows)), returned_item_rows(make_df(spark, rows))
        )
        sizes = partition_sizes(captured_dfs[-1])
    assert (
        sum(sizes) == 8000
        and max(sizes) < 2000
        and matched_df.first().sale_invoice_no == "0000"
    )
