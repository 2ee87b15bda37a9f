"""Test cleaning, warehouse tables and metrics on a ledger small enough to verify by hand."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support.compare import collect_sorted_rows
from tests.support.rows import (
    LEDGER,
    LOADED_AT,
    make_df,
    make_landing_row,
    random_landing_rows,
    write_dataset,
)
from tillhouse.analytics import monthly, products
from tillhouse.functions.dates import utc_now
from tillhouse.plans import cleaning, direct, sales, star
from tillhouse.queries import tables
from tillhouse.schemas import ORIGIN_COLUMNS, RAW_COLUMNS, TYPED_FIELDS, Table
from tillhouse.scratch import materialize


@pytest.fixture(scope="module")
def ledger(spark):
    return make_df(spark, LEDGER)


@pytest.fixture(scope="module")
def marts(ledger):
    return star.build_star(materialize(cleaning.clean_rows(ledger)), LOADED_AT)


def test_every_row_is_either_valid_or_rejected_with_a_reason(ledger):
    assert cleaning.valid_rows(ledger).count() == 13
    assert cleaning.clean_rows(ledger).count() == 11
    assert Counter(row.reason for row in cleaning.rejected_rows(ledger).collect()) == {
        "missing_field": 3,
        "bad_number": 3,
        "quantity_not_positive": 1,
        "price_not_positive": 2,
        "before_2000": 1,
    }


def test_validation_boundary_values(spark):
    valid_rows = [
        make_landing_row(invoice_date="2000-01-01"),
        make_landing_row(quantity="100", price="99999999.9999"),
    ]
    invalid_row = make_landing_row(quantity="1000000", price="10000")
    assert collect_sorted_rows(
        cleaning.rejected_rows(make_df(spark, [*valid_rows, invalid_row]))
    ) == [(*invalid_row, "amount_too_large")]


def test_deduplication_keeps_earliest_loaded_row(spark):
    later_load_time = LOADED_AT.replace(year=2023)
    duplicates = [
        make_landing_row(
            _loaded_at=later_load_time, _source_file="a.xlsx", source_sheet="A"
        ),
        make_landing_row(_source_file="c.xlsx", source_sheet="A", price="2.50"),
        make_landing_row(_source_file="b.xlsx", source_sheet="Z", customer_id="7.0"),
        make_landing_row(_source_file="b.xlsx", source_sheet="Y", invoice=" 1"),
    ]
    assert collect_sorted_rows(
        cleaning.clean_rows(make_df(spark, duplicates)), *ORIGIN_COLUMNS
    ) == [("Y", LOADED_AT, "b.xlsx")]


def test_cleaning_is_idempotent(spark):
    clean_df = materialize(
        cleaning.clean_rows(
            make_df(spark, random_landing_rows(1, range(40), faulty=True))
        )
    )
    string_df = clean_df.select(
        *(col(name).cast("string") for name in TYPED_FIELDS), *ORIGIN_COLUMNS
    )
    assert collect_sorted_rows(
        cleaning.clean_rows(string_df.toDF(*RAW_COLUMNS))
    ) == collect_sorted_rows(clean_df)


@pytest.mark.parametrize(
    "damage",
    [{"invoice_date": "junk"}, {"quantity": "3000000000"}, {"price": "100000000"}],
)
def test_strict_parsing_fails_on_fatal_value_even_if_no_column_is_read(
    spark, ledger, damage
):
    assert cleaning.parse_rows(ledger, strict=True).count() == len(LEDGER)
    (invalid_value,) = damage.values()
    with pytest.raises(PySparkException, match=f"Fatal cell.*{invalid_value}"):
        cleaning.parse_rows(
            make_df(spark, [*LEDGER, make_landing_row(**damage)]), strict=True
        ).count()


def test_country_ties_are_broken_by_latest_sale_then_alphabetically(marts):
    assert collect_sorted_rows(
        marts[Table.CUSTOMER_DIM], "customer_id", "country_name", "first_invoice_date"
    ) == [
        (1, "UK", date(2009, 12, 30)),
        (2, "Spain", date(2010, 1, 15)),
        (3, "Austria", date(2010, 3, 31)),
        (4, "UK", date(2010, 3, 31)),
    ]


def test_products_use_description_from_latest_sale(marts):
    assert collect_sorted_rows(
        marts[Table.PRODUCT_DIM], "product_id", "stock_code", "product_description"
    ) == [
        (1, "A1", "RED MUG XL"),
        (2, "B2", "BLUE BAG"),
        (3, "C3", "PEN"),
        (4, "D4", "CUP A"),
        (5, "E5", "GIFT"),
    ]


def test_date_dimension_has_no_gaps_and_uses_iso_weeks(marts):
    days = collect_sorted_rows(marts[Table.DATE_DIM])
    assert (len(days), days[0][0], days[-1][0]) == (92, 20091230, 20100331)
    assert days[2] == (
        20100101,
        date(2010, 1, 1),
        2010,
        1,
        1,
        1,
        53,
        LOADED_AT,
        "calendar",
    )


@pytest.mark.parametrize("calendar", [tables.dim_dates, tables.direct_dim_dates])
def test_date_dimension_has_a_single_utc_load_timestamp(spark, tmp_path, calendar):
    started_at = utc_now()
    dates_df = calendar(spark, write_dataset(tmp_path, invoice_raw=LEDGER))
    ((loaded_at,),) = set(collect_sorted_rows(dates_df, "_loaded_at"))
    assert started_at <= loaded_at <= utc_now()


def test_monthly_metrics_are_returned_in_chronological_order(marts):
    dated_fact_df = star.with_dates(marts[Table.FACT], marts[Table.DATE_DIM])
    assert monthly.revenue_by_month(dated_fact_df).collect() == [
        (2009, 12, Decimal("15")),
        (2010, 1, Decimal("13.0003")),
        (2010, 3, Decimal("35.5")),
    ]
    assert monthly.arpu_by_month(dated_fact_df).collect() == [
        (2009, 12, 15),
        (2010, 1, 6.50015),
        (2010, 3, 8.875),
    ]
    new_customers_df = monthly.new_customers_by_month(marts[Table.CUSTOMER_DIM])
    assert new_customers_df.collect() == [(2009, 12, 1), (2010, 1, 1), (2010, 3, 2)]
    assert [
        row.retention for row in monthly.retention_by_month(dated_fact_df).collect()
    ] == [0, 0.5, 0.5]


def test_direct_build_keeps_every_row_and_country(ledger):
    direct_marts = direct.build_direct_star(cleaning.clean_rows(ledger), LOADED_AT)
    assert collect_sorted_rows(direct_marts[Table.FACT], "transaction_id") == list(
        zip(range(1, 12))
    )
    assert direct_marts[Table.FACT].agg(F.sum("revenue")).first()[0] == Decimal(
        "73.5003"
    )
    assert direct_marts[Table.CUSTOMER_DIM].count() == 7
    assert direct_marts[Table.DATE_DIM].count() == 93


def test_sales_from_valid_rows_match_marts_in_any_row_order(spark):
    rows = random_landing_rows(4, range(80), faulty=True)
    reordered_df = make_df(spark, rows[::-1] + rows[:50]).repartition(5)
    flat_df = star.flatten(
        star.build_star(materialize(cleaning.clean_rows(reordered_df)), LOADED_AT)
    )
    line_sales_df = sales.line_sales(cleaning.valid_rows(make_df(spark, rows)))
    assert collect_sorted_rows(line_sales_df) == collect_sorted_rows(
        flat_df, *line_sales_df.columns
    )


def test_stock_codes_are_clustered_transitively_by_exact_description(spark):
    code_descriptions = [
        ("9", "X"),
        ("10", "X"),
        ("9", "Y"),
        ("b", "Y"),
        ("b", "Z"),
        ("B", "Z"),
        ("c", "z"),
    ]
    rows = [
        make_landing_row(stock_code=code, description=description)
        for code, description in code_descriptions * 2
    ]
    rows.append(make_landing_row(stock_code="c", description="Z", quantity="-1"))
    assert collect_sorted_rows(
        products.cluster_stock_codes(cleaning.valid_rows(make_df(spark, rows)))
    ) == [
        ("10", "10", 4),
        ("9", "10", 4),
        ("B", "10", 4),
        ("b", "10", 4),
        ("c", "c", 1),
    ]
