"""Tests for the memory usage of reports on raw landing data."""

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.plans import physical_plan
from tests.support.rows import make_df, make_landing_row
from tillhouse.operators import sizing
from tillhouse.plans import load_reports


def test_sheet_profile_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    rows = [
        make_landing_row(invoice=str(n % 100), description=None) for n in range(125)
    ]
    profile_df = load_reports.profile_landed_sheets(make_df(spark, rows))
    first_stage = physical_plan(profile_df).rpartition("Exchange")[2]
    assert ", 13), REPARTITION_BY_NUM" in first_stage and "Aggregate" not in first_stage
    assert collect_sorted_rows(
        profile_df, "row_count", "duplicates", "missing_description"
    ) == [(125, 25, 125)]


def test_duplicates_are_counted_across_batches_without_map_side_aggregation(spark):
    rows = [
        make_landing_row(country=None),
        make_landing_row(country=""),
        make_landing_row(country=None),
    ] * 9000 + [make_landing_row(country=" ")]
    duplicates_df = load_reports.find_duplicate_rows(make_df(spark, rows))
    assert "Aggregate" not in physical_plan(duplicates_df).rpartition("Exchange")[2]
    assert dict(collect_sorted_rows(duplicates_df, "country", "extra_copies")) == {
        None: 17_999,
        "": 8999,
    }


@pytest.mark.parametrize("rows, partitions", [(150, 151), (480, 200), (2000, 2001)])
def test_shuffle_buffers_map_side_only_if_reducers_would_hold_more_rows(
    spark, monkeypatch, rows, partitions
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)
    duplicates_df = load_reports.find_duplicate_rows(
        make_df(spark, [make_landing_row(invoice=str(n)) for n in range(rows)])
    )
    assert f", {partitions}), REPARTITION_BY_NUM" in physical_plan(duplicates_df)
