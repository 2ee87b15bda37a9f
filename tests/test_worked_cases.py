"""Test reports on a small synthetic sales dataset against hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.rows import LOADED_AT, make_landing_row, write_dataset
from tillhouse.queries.registry import all_queries

JANUARY, FEBRUARY, MARCH, APRIL = (date(2021, month, 1) for month in (1, 2, 3, 4))


def make_invoice_line(
    invoice,
    customer_id,
    month_day,
    stock_code,
    quantity,
    price,
    country="UK",
    **lineage,
) -> tuple:
    values = {
        "stock_code": stock_code,
        "description": stock_code.lower(),
        "quantity": str(quantity),
        "price": str(price),
    }
    return make_landing_row(
        invoice=invoice,
        customer_id=customer_id,
        invoice_date=f"2021-{month_day}",
        country=country,
        **values,
        **lineage,
    )


FIRST_LOAD = [
    # The same line twice in one sheet and once more in another file.
    *[make_invoice_line("1", "1", "01-01", "A", 2, 5)] * 2,
    make_invoice_line("1", "1", "01-01", "A", 2, 5, _source_file="b.xlsx"),
    # A January invoice whose line is re-entered in February, along with an additional line.
    make_invoice_line("2", "2", "01-31", "A", 1, 4, "Spain"),
    make_invoice_line("2", "2", "02-01", "A", 1, 4, "Spain"),
    make_invoice_line("2", "2", "02-01", "B", 1, 6, "Italy"),
    make_invoice_line("3", "1", "03-02", "B", 4, 2),
    # An invoice with two customers, a return and a guest purchase.
    make_invoice_line("4", "3", "03-02", "A", 1, 1),
    make_invoice_line("4", "4", "03-02", "B", 1, 2),
    make_invoice_line("C5", "1", "03-03", "B", -1, 2),
    make_invoice_line("6", None, "03-03", "B", 1, 2),
]
NEXT_LOAD = [
    make_invoice_line("3", "1", "03-02", "A", 1, 1),
    make_invoice_line("7", "2", "04-01", "A", 1, 3),
    FIRST_LOAD[0],
]

EXPECTED = {
    "sheet_overlap": [
        ("a.xlsx", "S1", "b.xlsx", "S1", 1, datetime(2021, 1, 1), datetime(2021, 1, 1))
    ],
    "cleaning_funnel": [("a.xlsx", 10, 9, 8, 8, 7), ("b.xlsx", 1, 1, 1, 1, 0)],
    "duplicate_rows": [
        ("a.xlsx", "S1", "1", "A", "a", "2", "2021-01-01", "5", "1", "UK", 1)
    ],
    "build_reconciliation": [
        (JANUARY, 14, 0, 10, 4, 20),
        (FEBRUARY, 10, 0, -10, 0, 0),
        (MARCH, 11, 3, 0, 0, 8),
    ],
    "revenue_restatement": [
        (JANUARY, 20, 20, 0, 2, 2, "unchanged"),
        (MARCH, 8, 9, 1, 1, 1, "restated"),
        (APRIL, 0, 3, 3, 0, 1, "new"),
    ],
    "cohort_retention": [(JANUARY, 0, 2, 2, 20, 1.0), (JANUARY, 2, 2, 1, 8, 0.5)],
    "monthly_customer_flows": [
        (JANUARY, 2, 2, 0, 0, 0),
        (FEBRUARY, 0, 0, 0, 0, 2),
        (MARCH, 1, 0, 0, 1, 0),
    ],
    "revenue_calendar_rollup": [
        ("month", "2021-01", 20, 2, 2, 10.0),
        ("month", "2021-03", 8, 1, 1, 8.0),
        ("quarter", "2021-Q1", 28, 3, 2, 14.0),
        ("total", "all", 28, 3, 2, 14.0),
        ("week", "2020-W53", 10, 1, 1, 10.0),
        ("week", "2021-W04", 10, 1, 1, 10.0),
        ("week", "2021-W09", 8, 1, 1, 8.0),
        ("year", "2021", 28, 3, 2, 14.0),
    ],
    "country_monthly_metrics": [
        ("Spain", JANUARY, 10, 1, 10.0, 1, 0.0),
        ("UK", JANUARY, 10, 1, 10.0, 1, 0.0),
        ("UK", MARCH, 8, 1, 8.0, 0, 1.0),
    ],
    "top_products_by_month": [
        (JANUARY, 1, "A", "a", 3, 14, 0.7),
        (JANUARY, 2, "B", "b", 1, 6, 0.3),
        (MARCH, 1, "B", "b", 4, 8, 1.0),
    ],
    "monthly_net_revenue": [(JANUARY, 20, 0, 20, 0.0), (MARCH, 8, 2, 6, 0.25)],
    "legacy_customer_dim": [
        (1, "Spain", date(2016, 5, 1), LOADED_AT, "c"),
        (1, "UK", date(2016, 5, 1), LOADED_AT, "a"),
    ],
    "stream_daily_revenue": [
        (JANUARY, "UK", 1, 2, 10),
        (date(2021, 1, 31), "Spain", 1, 1, 4),
        (FEBRUARY, "Italy", 1, 1, 6),
        (FEBRUARY, "Spain", 1, 1, 4),
        (date(2021, 3, 2), "UK", 3, 6, 11),
    ],
    "stream_customer_country": [
        (1, "UK", 1, 2, datetime(2021, 1, 1), datetime(2021, 3, 2)),
        (2, "Spain", 2, 3, datetime(2021, 1, 31), datetime(2021, 2, 1)),
        (3, "UK", 1, 1, datetime(2021, 3, 2), datetime(2021, 3, 2)),
        (4, "UK", 1, 1, datetime(2021, 3, 2), datetime(2021, 3, 2)),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    invoices = [
        ("1", 1, datetime(1999, 12, 31)),
        ("2", 1, datetime(2016, 5, 1, 9)),
        ("3", 2, datetime(2016, 1, 1)),
    ]
    customers = [
        (1, 1, LOADED_AT, "b"),
        (1, 1, None, "a"),
        (1, 2, LOADED_AT, "c"),
        (2, 3),
        (3, 1),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("worked"),
        invoice_raw=FIRST_LOAD,
        invoice_raw_next=NEXT_LOAD,
        legacy_countries=[(1, "UK"), (2, "Spain"), (3, None)],
        legacy_customers=customers,
        legacy_invoices=invoices,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, folder, name):
    assert collect_sorted_rows(all_queries()[name](spark, folder)) == EXPECTED[name]


def test_trailing_metrics_include_sale_for_thirty_days(spark, folder):
    daily_metrics = [
        row[1:]
        for row in collect_sorted_rows(
            all_queries()["daily_trailing_metrics"](spark, folder)
        )
    ]
    assert daily_metrics == [(10, 1, 10, 1, 10.0), *[(0, 0, 10, 1, 10.0)] * 29] * 2 + [
        (8, 1, 8, 1, 8.0)
    ]
