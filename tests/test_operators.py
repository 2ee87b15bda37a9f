"""Test the generic operators against brute-force results, using size limits low enough to take effect."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.rows import make_df
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import count_frequent_pairs
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import as_of_join
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.periods import build_validity_periods
from tillhouse.operators.profiling import frequent_values
from tillhouse.operators.quantiles import estimate_quantiles, with_quantile_scores
from tillhouse.operators.spines import explode_sequence
from tillhouse.session import session_settings

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def random_timestamp(rng: random.Random) -> datetime:
    return datetime(2021, 1, 1) + timedelta(hours=6 * rng.randrange(40))


def make_baskets_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, rows, "basket bigint, item string")


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    full_df = make_df(spark, [(1, "a")], "n int, s string")
    partial_df = make_df(spark, [("a",)], "s string")
    assert collect_sorted_rows(union_by_name([full_df, partial_df, full_df])) == [
        (None, "a"),
        (1, "a"),
        (1, "a"),
    ]


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark, partitions):
    names = [f"{'hot' if n % 3 else n}/{n}" for n in range(3000)]
    with session_settings(
        spark, {**NO_PARTITION_COALESCING, "spark.sql.shuffle.partitions": partitions}
    ):
        numbered_df = number_rows(
            make_df(spark, zip(names), "name string"), "id", ["name"], start=10
        )
    assert collect_sorted_rows(numbered_df) == list(enumerate(sorted(names), start=10))


def test_unordered_row_numbering_skips_empty_partitions(spark):
    sparse_df = spark.range(0, 100, numPartitions=10).filter(
        "id BETWEEN 25 AND 44 OR id = 71"
    )
    assert collect_sorted_rows(number_rows(sparse_df, "n", order_by=[]), "n") == list(
        zip(range(1, 22))
    )


def test_explode_sequence_is_contiguous_across_blocks(spark):
    exploded_df = explode_sequence(
        make_df(spark, zip([0, 1, 10_000, 25_001]), "n int"), col("n"), "i"
    )
    stats_df = exploded_df.groupBy("n").agg(
        count("*"), count_distinct("i"), F.min("i"), F.max("i")
    )
    assert collect_sorted_rows(stats_df) == [
        (n, n, n, 1, n) for n in (1, 10_000, 25_001)
    ]


def test_as_of_join_finds_the_latest_event(spark):
    rng = random.Random(1)
    events = [
        (rng.choice("aaaaaaabc"), rng.randrange(99), random_timestamp(rng))
        for _ in range(80)
    ]
    probes = [(rng.choice("abcd"), random_timestamp(rng)) for _ in range(200)]

    def find_latest_event(key, timestamp):
        candidates = [
            event[1:] for event in events if event[0] == key and event[2] <= timestamp
        ]
        return min(
            candidates,
            key=lambda event: (timestamp - event[1], event[0]),
            default=(None, None),
        )

    joined_df = as_of_join(
        make_df(spark, probes, "key string, at timestamp_ntz"),
        make_df(spark, events, "key string, label int, at timestamp_ntz"),
        ["key"],
        "at",
    )
    expected = sort_rows((*probe, *find_latest_event(*probe)) for probe in probes)
    assert (
        collect_sorted_rows(joined_df, "key", "at", "match.label", "match.at")
        == expected
    )


def test_validity_periods_track_changes_within_and_across_days(spark):
    rng = random.Random(2)
    values_by_key_time = {
        (rng.randrange(9), random_timestamp(rng)): rng.choice("xxxxxxyz")
        for _ in range(300)
    }
    observations = sorted(
        (*key_time, value) for key_time, value in values_by_key_time.items()
    )
    expected = []
    for key, history in groupby(observations, lambda row: row[0]):
        starts = [next(run) for _, run in groupby(history, lambda row: row[2])]
        ends = [start[1] for start in starts[1:]] + [None]
        expected += [
            (key, n + 1, s[2], s[1], end)
            for n, (s, end) in enumerate(zip(starts, ends))
        ]

    df = make_df(spark, observations, "key int, at timestamp_ntz, value string")
    assert (
        collect_sorted_rows(build_validity_periods(df, ["key"], "at", "value"))
        == expected
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(3).sample(range(1000), 260)
    chain = nodes[:150]
    star = nodes[150:250]
    cycle = nodes[250:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], n) for n in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    components_df = connected_components(
        make_df(spark, edges * 2, "one int, other int")
    )
    groups = (chain, star, cycle)
    assert collect_sorted_rows(components_df) == sorted(
        (n, min(group)) for group in groups for n in group if n > min(group)
    )


@pytest.mark.parametrize(
    ("min_baskets", "limits"),
    [
        (5, {}),
        (5, {"task_baskets": 9}),
        (5, {"stripe_items": 6}),
        (3, {"stripe_items": 2, "task_baskets": 9}),
        (1, {"stripe_items": 6}),
    ],
)
def test_pair_counts_are_exact_regardless_of_size_limits(spark, min_baskets, limits):
    rng = random.Random(4)
    items = [f"p{n}" for n in range(30)]
    sizes = [rng.randrange(1, 6) for _ in range(80)] + [30, 30, 25, 20, 12, 12, 9, 7]
    baskets = [{*rng.sample(items, size), rng.choice(["hot", "p1"])} for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        pairs_df = count_frequent_pairs(
            make_baskets_df(spark, baskets), min_baskets, **limits
        )
        assert collect_sorted_rows(pairs_df) == sorted(expected)


def test_large_basket_is_counted_without_generating_all_its_pairs(spark):
    num_items = 60_000
    large_basket_df = spark.range(num_items).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets_df = spark.range(4 * num_items).selectExpr(
        "id DIV 2 AS basket", f"id % {num_items} AS item"
    )
    pairs_df = count_frequent_pairs(
        large_basket_df.union(two_item_baskets_df), min_baskets=5
    )
    assert collect_sorted_rows(pairs_df) == [
        (n, n + 1, 5, 5, 5) for n in range(0, num_items, 2)
    ]


@pytest.mark.parametrize("task_items", [0, 60, 1_000_000])
def test_frequent_itemsets_are_exact_regardless_of_task_size(spark, task_items):
    rng = random.Random(5)
    baskets = [rng.sample("abcdefghijKé", rng.randrange(1, 7)) for _ in range(90)]
    baskets += [list("cdefg")] * 6
    subsets = (
        s
        for b in baskets
        for size in range(2, 7)
        for s in combinations(sorted(b), size)
    )
    expected = [(list(items), n) for items, n in Counter(subsets).items() if n >= 6]
    assert collect_sorted_rows(
        find_frequent_itemsets(make_baskets_df(spark, baskets), 6, task_items)
    ) == sorted(expected)


@pytest.mark.parametrize("size", [1, 3, 500])
def test_quantile_scores_give_ties_the_same_score(spark, size):
    rng = random.Random(size)
    values = [rng.choice([1, 1, rng.randrange(50)]) for _ in range(size)]
    df = make_df(spark, enumerate(values), "id int, value int")
    with session_settings(spark, NO_PARTITION_COALESCING):
        scored_df = with_quantile_scores(
            df, "id", {"up": df.value, "down": -df.value}, levels=5
        )
    assert collect_sorted_rows(scored_df) == [
        (
            n,
            v,
            1 + 5 * sum(o < v for o in values) // size,
            1 + 5 * sum(o > v for o in values) // size,
        )
        for n, v in enumerate(values)
    ]


def test_estimated_quantiles_are_input_values_even_beyond_double_precision(spark):
    values = [Decimal(f"{n}000000000000000.0001") for n in range(1, 11)]
    df = make_df(
        spark, [(1, value) for value in values], "group int, value decimal(24,4)"
    )
    estimates_df = estimate_quantiles(
        df, ["group"], "value", {"p50": 0.5, "p90": 0.9}, 0.001
    )
    assert collect_sorted_rows(estimates_df) == [(1, 10, values[4], values[8])]


@pytest.mark.parametrize("order", ["id", "text", "xxhash64(id)"])
def test_frequent_values_stay_within_error_bounds_in_any_row_order(spark, order):
    text_expr = (
        "CASE WHEN id % 100 = 0 THEN 'spread' WHEN id < 1100 THEN 'bunched' "
        "WHEN id % 200 = 1 THEN 'too rare' WHEN id % 3 = 0 THEN NULL ELSE string(id) END AS text"
    )
    with session_settings(spark, NO_PARTITION_COALESCING):
        df = spark.range(100_000).selectExpr("id", text_expr).orderBy(expr(order))
        estimates = dict(
            collect_sorted_rows(
                frequent_values(df, ["text"], 0.01, 0.002),
                "cell_text",
                "estimated_rows",
            )
        )
    assert estimates == {
        "spread": pytest.approx(1000, abs=200),
        "bunched": pytest.approx(1089, abs=200),
    }
