"""Test range ID assignment and range-partitioned lookup joins."""

from collections import Counter

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.rows import make_df
from tillhouse.operators.joins import lookup_join, range_partitioned_lookup_join
from tillhouse.operators.sizing import assign_range_ids


def test_ranges_follow_key_order_and_are_balanced(spark):
    keys = [
        f"{prefix}{n}"
        for prefix in ("", "C", "\u00e9", "\uffe5", "\U0001f9fe")
        for n in range(600)
    ]
    ranged_df = assign_range_ids(
        make_df(spark, zip(keys), "key string"), "range_no", "key", 6
    )
    range_ids = [range_id for _, range_id in sorted(ranged_df.collect())]
    assert range_ids == sorted(range_ids)
    assert set(range_ids) == set(range(6))
    assert max(Counter(range_ids).values()) < 750


@pytest.mark.parametrize("ranges", [1, 3])
def test_explicit_range_ends_are_inclusive_upper_bounds(spark, ranges):
    keys_df = make_df(spark, zip("abbbcdefghij"), "key string")
    range_ids = dict(
        assign_range_ids(keys_df, "range_no", "key", ranges, ends=["b", "e"]).collect()
    )
    assert range_ids["b"] < range_ids["c"] and range_ids["e"] < range_ids["f"]


def test_empty_input_produces_no_ranges(spark):
    assert (
        assign_range_ids(
            make_df(spark, [], "key string"), "range_no", "key", 4
        ).collect()
        == []
    )


def test_range_partitioned_lookup_join_matches_inner_join(spark):
    sales = [
        (0, "a", 1),
        (0, "a", 1),
        (1, "a", None),
        (None, "b", 2),
        (1, "c", 3),
        (2, "unknown", 4),
        (2, None, 5),
    ]
    sales_df = make_df(spark, sales, "range_no int, code string, quantity int")
    lookup_df = make_df(
        spark,
        [("a", 10), ("b", 20), ("c", None), ("unsold", 40), (None, 50)],
        "code string, id int",
    )
    joined_df = range_partitioned_lookup_join(
        sales_df, lookup_df, ["code"], ["range_no"], 3
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lookup_join(sales_df, lookup_df, ["code"]).select(*joined_df.columns)
    )
    assert joined_df.count() == 5
