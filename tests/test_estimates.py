"""Tests of approximate reports against exact results, and of models against held-out data and baselines."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import collect_sorted_rows, run_sql
from tests.support.rows import (
    LEDGER,
    make_landing_row,
    random_landing_rows,
    write_dataset,
)
from tillhouse.queries import estimates, reports
from tillhouse.queries.expected import load_expected_sql
from tillhouse.queries.registry import all_queries
from tillhouse.schemas import RAW_FIELDS


@pytest.fixture(scope="module", params=["sf0.1", "tangled"])
def folder(request, spark, data_root, tmp_path_factory):
    if request.param == "tangled":
        rows = random_landing_rows(7, range(150), faulty=True)
        return write_dataset(tmp_path_factory.mktemp("tangled"), invoice_raw=rows)
    return data_root / request.param


@pytest.fixture
def is_large(folder) -> bool:
    """Whether the dataset is large enough to require a model to beat its baseline."""
    return folder.name == "sf0.1"


def exact_result(folder, query_name: str) -> pd.DataFrame:
    return run_sql(folder, load_expected_sql(query_name)).to_pandas()


def result(query, spark, folder) -> pd.DataFrame:
    return query(spark, folder).toArrow().to_pandas()


def is_within_tolerance(estimate: pd.Series, exact: pd.Series) -> bool:
    return (abs(estimate - exact) <= np.maximum(0.05 * exact, 2)).all()


def test_approx_period_arpu_is_within_tolerance(spark, folder):
    key = ["grain", "period_name"]
    actual = (
        result(estimates.approx_period_arpu, spark, folder).set_index(key).sort_index()
    )
    expected = (
        exact_result(folder, "revenue_calendar_rollup")
        .query("grain != 'week'")
        .set_index(key)
        .sort_index()
    )
    assert actual.revenue.equals(expected.revenue)
    assert is_within_tolerance(actual.active_customers, expected.active_customers)
    assert np.allclose(
        actual.arpu, actual.revenue.astype(float) / actual.active_customers
    )


def test_approx_invoice_value_quantiles_are_within_tolerance(spark, folder):
    invoice_totals = (
        exact_result(folder, "sales")
        .groupby(["month_start", "invoice_no"])
        .revenue.sum()
    )
    monthly_rows = collect_sorted_rows(
        estimates.approx_invoice_value_quantiles(spark, folder)
    )
    assert [row[:2] for row in monthly_rows] == list(
        invoice_totals.groupby("month_start").size().items()
    )
    for month, invoice_count, *quantiles in monthly_rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(np.sort(invoice_totals[month]) == estimate) + 1
            assert (
                abs(ranks - probability * invoice_count).min()
                <= 0.002 * invoice_count + 1
            )


def test_approx_landing_profile_is_within_tolerance(spark, folder):
    cells = pd.read_parquet(folder / "invoice_raw.parquet").melt(
        "_loaded_at", RAW_FIELDS, "column_name"
    )
    cells = cells.assign(
        null=cells.value.isna(), blank=cells.value.str.strip(" ") == ""
    )
    grouped = cells.groupby(["_loaded_at", "column_name"])
    actual = (
        result(estimates.approx_landing_profile, spark, folder)
        .set_index(grouped.keys)
        .sort_index()
    )
    assert actual.row_count.equals(grouped.size())
    assert actual.null_count.equals(grouped.null.sum()) and actual.blank_count.equals(
        grouped.blank.sum()
    )
    assert is_within_tolerance(actual.distinct_values, grouped.value.nunique())


def test_approx_frequent_values_are_within_tolerance(spark, folder):
    raw = pd.read_parquet(folder / "invoice_raw.parquet")
    shares = raw[["customer_id", "stock_code", "country"]].melt().value_counts() / len(
        raw
    )
    actual = {
        row[:2]: row[2] / len(raw)
        for row in collect_sorted_rows(estimates.approx_frequent_values(spark, folder))
    }
    assert (
        set(shares[shares >= 0.01].index)
        <= set(actual)
        <= set(shares[shares >= 0.008].index)
    )
    assert all(abs(share - shares[value]) <= 0.002 for value, share in actual.items())


def test_stock_code_families_match_naive_label_propagation(spark, folder):
    edges = exact_result(folder, "staging_clean")[
        ["stock_code", "product_description"]
    ].drop_duplicates()
    labels, previous_labels = edges.stock_code, None
    while not labels.equals(previous_labels):
        description_labels = labels.groupby(edges.product_description).transform("min")
        labels, previous_labels = (
            description_labels.groupby(edges.stock_code).transform("min"),
            labels,
        )
    family = labels.groupby(edges.stock_code).min()
    expected = zip(family.index, family, family.map(family.value_counts()))
    assert collect_sorted_rows(reports.stock_code_families(spark, folder)) == sorted(
        expected
    )


def test_segments_have_lower_inertia_than_revenue_quintiles(spark, folder):
    feature_cols = ["recency_days", "invoices", "revenue"]
    rfm = exact_result(folder, "customer_rfm")
    segments = result(estimates.customer_segments, spark, folder).merge(
        rfm, validate="1:1"
    )
    assert len(segments) == len(rfm)
    mean_revenue = segments.revenue.astype(float).groupby(segments.segment).mean()
    assert list(mean_revenue.sort_values().index) == [1, 2, 3, 4, 5]

    log_features = np.log1p(segments[feature_cols].astype(float))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(segments.segment).mean().to_numpy()
    nearest_segment = (
        np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2).argmin(axis=1)
        + 1
    )
    assert (nearest_segment == segments.segment).mean() >= 0.95

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(segments.segment) < compute_inertia(segments.revenue_score)


def test_repeat_purchase_scores_beat_base_rate_on_held_out_customers(
    spark, folder, is_large
):
    sales = exact_result(folder, "sales")
    cutoff = sales.full_date.max() - timedelta(days=90)
    date_ranges = (
        sales.groupby("customer_id")
        .full_date.agg(["min", "max"])
        .loc[lambda df: df["min"] <= cutoff]
    )
    scores = (
        result(estimates.repeat_purchase_scores, spark, folder)
        .set_index("customer_id")
        .sort_index()
    )
    assert scores.bought_again.equals(date_ranges["max"] > cutoff)
    assert (scores.is_test == (scores.index % 5 == 0)).all() and scores.score.between(
        0, 1
    ).all()

    if is_large:
        held_out = scores[scores.is_test]
        base_rate = scores[~scores.is_test].bought_again.mean()
        labels = held_out.bought_again.astype(float)
        assert ((held_out.score - labels) ** 2).mean() < 0.9 * (
            (base_rate - labels) ** 2
        ).mean()


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, folder, is_large
):
    sales = exact_result(folder, "sales")
    is_train = sales.full_date <= sales.full_date.max() - timedelta(days=90)
    train_purchases = sales[is_train].groupby("customer_id").stock_code.agg(set)
    test_purchases = set(zip(sales[~is_train].customer_id, sales[~is_train].stock_code))
    buyer_counts = sales[is_train].groupby("stock_code").customer_id.nunique()
    popular_codes = list(buyer_counts.sort_values(ascending=False, kind="stable").index)

    offers = result(estimates.product_recommendations, spark, folder).sort_values(
        "offer_rank"
    )
    assert list(offers.bought_later) == [
        pair in test_purchases for pair in zip(offers.customer_id, offers.stock_code)
    ]
    offers_by_customer = dict(list(offers.groupby("customer_id")))
    baseline_hits = 0
    for customer_id, purchased_codes in train_purchases.items():
        candidates = [code for code in popular_codes if code not in purchased_codes]
        customer_offers = offers_by_customer.pop(customer_id, offers[:0])
        assert list(customer_offers.offer_rank) == list(
            range(1, len(candidates[:10]) + 1)
        )
        assert len(set(customer_offers.stock_code).intersection(candidates)) == len(
            customer_offers
        )
        assert customer_offers.score.is_monotonic_decreasing
        baseline_hits += sum(
            (customer_id, code) in test_purchases for code in candidates[:10]
        )
    assert not offers_by_customer
    assert not is_large or offers.bought_later.sum() > 1.1 * baseline_hits


def test_forecast_beats_trailing_mean_baseline(spark, folder, is_large):
    sales = exact_result(folder, "sales").merge(exact_result(folder, "dim_customers"))
    age_days = sales.full_date.map(
        lambda day, last_date=sales.full_date.max(): (last_date - day).days
    )
    forecast = result(estimates.daily_revenue_forecast, spark, folder)
    countries = sales[age_days >= 28].country_name.unique()
    assert forecast.groupby(
        "country_name"
    ).full_date.nunique().to_dict() == dict.fromkeys(countries, 28)
    daily_revenue = (
        sales[age_days < 28]
        .groupby(["country_name", "full_date"])
        .revenue.sum()
        .to_dict()
    )
    keys = zip(forecast.country_name, forecast.full_date)
    assert list(forecast.actual_revenue) == [daily_revenue.get(key, 0) for key in keys]
    assert (
        np.isfinite(forecast.forecast_revenue).all()
        and (forecast.forecast_revenue >= 0).all()
    )

    if is_large:
        means = (
            sales[age_days.between(28, 55)]
            .groupby("country_name")
            .revenue.sum()
            .astype(float)
            / 28
        )
        observed = forecast.actual_revenue.astype(float)
        baseline = forecast.country_name.map(means).fillna(0)
        assert (
            abs(forecast.forecast_revenue - observed).sum()
            < 0.9 * abs(baseline - observed).sum()
        )


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (estimates.repeat_purchase_scores, "bought_again"),
        (estimates.product_recommendations, "bought_later"),
        (estimates.daily_revenue_forecast, "actual_revenue"),
    ],
)
def test_held_out_outcomes_do_not_leak_into_models(
    spark, tmp_path_factory, query, outcome
):
    def make_purchase(customer_id: int, day: str, code: int) -> tuple:
        invoice = f"{customer_id}/{day}"
        return make_landing_row(
            invoice=invoice,
            customer_id=str(customer_id),
            invoice_date=day,
            stock_code=str(code),
        )

    base_rows = [
        make_purchase(n, f"2021-0{n % 3 + 1}-11", n % 4 + k)
        for n in range(40)
        for k in range(2)
    ]
    base_rows += [make_purchase(n, "2021-12-31", 0) for n in range(1, 40, 3) if n % 5]
    original, perturbed = (
        result(
            query,
            spark,
            write_dataset(
                tmp_path_factory.mktemp("world"), invoice_raw=base_rows + held_out_rows
            ),
        )
        for held_out_rows in (
            [],
            [make_purchase(n, "2021-12-30", 4) for n in range(0, 40, 5)],
        )
    )
    original, perturbed = (
        df.sort_values(list(df.columns[:2]), ignore_index=True)
        for df in (original, perturbed)
    )
    assert not original[outcome].equals(perturbed[outcome])
    pd.testing.assert_frame_equal(
        original.drop(columns=outcome), perturbed.drop(columns=outcome)
    )


def test_forecast_is_robust_to_an_outlier_invoice(spark, tmp_path):
    mondays = [date(2021, 1, 4) + timedelta(weeks=n) for n in range(12)]
    rows = [
        make_landing_row(invoice=str(day), invoice_date=str(day)) for day in mondays
    ]
    rows.append(
        make_landing_row(invoice="huge", invoice_date="2021-02-16", quantity="1000000")
    )
    forecast_df = estimates.daily_revenue_forecast(
        spark, write_dataset(tmp_path, invoice_raw=rows)
    )
    assert (
        collect_sorted_rows(forecast_df, "actual_revenue", "forecast_revenue")
        == [(0, 0)] * 24 + [(2.5, 2.5)] * 4
    )


def test_identical_customers_share_one_segment(spark, tmp_path):
    rows = [
        make_landing_row(invoice=str(n), customer_id=str(n), price="0.1")
        for n in range(9)
    ]
    segments_df = estimates.customer_segments(
        spark, write_dataset(tmp_path, invoice_raw=rows)
    )
    assert collect_sorted_rows(segments_df, "segment") == [(1,)] * 9


def test_repeat_purchase_scores_handle_single_class_labels(spark, tmp_path):
    scores_df = estimates.repeat_purchase_scores(
        spark, write_dataset(tmp_path, invoice_raw=LEDGER)
    )
    assert collect_sorted_rows(scores_df) == [(1, False, True, pytest.approx(2 / 3))]


@pytest.mark.parametrize(
    "query",
    [
        reports.stock_code_families,
        *(q for q in all_queries().values() if q.__module__ == estimates.__name__),
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_dataset(tmp_path)).collect() == []
