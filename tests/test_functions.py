from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.rows import make_df
from tillhouse.functions import dates, parsing
from tillhouse.session import session_settings


def apply(spark, column_fn, values, data_type="string") -> dict:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn("value")).collect())


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_blank_to_null_trims_only_ascii_spaces(spark):
    cases = {" a b ": "a b", "": None, "   ": None, None: None, "\ta": "\ta", " ": " "}
    assert apply(spark, parsing.blank_to_null, cases) == cases


def test_parse_int(spark, either_ansi_mode):
    cases = {
        " 12 ": 12,
        "-3": -3,
        "0012": 12,
        "-0": 0,
        "0" * 40 + "7": 7,
        "-2147483648": -(2**31),
    }
    cases |= dict.fromkeys(
        ["2147483648", "+5", "2.0", "1,200", "1e2", "5\n", "5\t", "１", "-", ""]
    )
    assert apply(spark, parsing.parse_int, cases) == cases


def test_parse_decimal(spark, either_ansi_mode):
    valid_cases = {
        "2.5": "2.5",
        "1.00005": "1.0001",
        "-1.00005": "-1.0001",
        "0.00004": "0",
        "0.0000" + "4" + "9" * 60: "0",
        "0" * 60 + "1.5": "1.5",
        "99999999.99994": "99999999.9999",
    }
    cases = {text: Decimal(value) for text, value in valid_cases.items()}
    cases |= dict.fromkeys(
        ["99999999.99995", "9" * 60, ".5", "5.", "1e2", "+1", "2,5", "NaN", "1\n"]
    )
    assert apply(spark, parsing.parse_decimal, cases) == cases


def test_parse_id(spark, either_ansi_mode):
    cases = {"5": 5, "5.0": 5, " 005 ": 5, "9223372036854775807.0": 2**63 - 1}
    cases |= dict.fromkeys(["9223372036854775808", "5.00", "5.1", "-5", "5.", "guest"])
    assert apply(spark, parsing.parse_id, cases) == cases


def test_parse_timestamp(spark, either_ansi_mode):
    cases = {
        "2020-02-29": datetime(2020, 2, 29),
        " 2020-02-29T09:30 ": datetime(2020, 2, 29, 9, 30),
        "2020-02-29 09:30:01.25": datetime(2020, 2, 29, 9, 30, 1, 250_000),
        # This local time falls in a DST gap in the session time zone.
        "2020-09-27 02:30:00": datetime(2020, 9, 27, 2, 30),
    }
    cases |= dict.fromkeys(
        ["2021-02-29", "2020-2-9", "2020", "0000-01-01", "12/1/2010 8:26", "today"]
    )
    invalid_times = [
        " 24:00",
        " 09",
        " 09:30:60",
        " 09:30:00Z",
        " 09:30:00.1234567",
        "\n",
    ]
    cases |= dict.fromkeys(f"2020-02-29{time}" for time in invalid_times)
    assert apply(spark, parsing.parse_timestamp, cases) == cases


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**7), 10**7, places=6), min_size=20))
def test_decimals_round_half_away_from_zero(spark, numbers):
    cases = {f"{n:f}": n.quantize(Decimal("0.0001"), ROUND_HALF_UP) for n in numbers}
    assert apply(spark, parsing.parse_decimal, cases) == cases


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=20))
def test_iso_timestamps_parse_to_correct_date_keys(spark, timestamps):
    cases = {
        ts.isoformat(): int(ts.date().isoformat().replace("-", "")) for ts in timestamps
    }
    assert (
        apply(
            spark, lambda column: dates.date_key(parsing.parse_timestamp(column)), cases
        )
        == cases
    )


def test_week_periods_use_iso_year(spark):
    periods = apply(
        spark, dates.periods_of, [date(2021, 1, 1), date(2019, 12, 30)], "date"
    )
    assert dict(periods[date(2021, 1, 1)]) == {
        "week": "2020-W53",
        "month": "2021-01",
        "quarter": "2021-Q1",
        "year": "2021",
        "total": "all",
    }
    assert dict(periods[date(2019, 12, 30)])["week"] == "2020-W01"
