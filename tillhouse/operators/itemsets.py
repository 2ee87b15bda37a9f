"""Exact frequent itemset mining with bounded memory per task."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize
from tillhouse.session import register_pickle_by_value

ITEMS_PER_TASK = 1_000_000

_ITEMSETS_PER_BATCH = 10_000


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int, items_per_task: int = ITEMS_PER_TASK
) -> DataFrame:
    """Return `items, baskets` for each sorted set of two or more items in at least `min_support` baskets.

    `basket_items` must be a materialized table of distinct `basket, item` pairs.

    Itemsets are grown by prefix projection (Han et al., "Mining Frequent Patterns without Candidate
    Generation", 2000): for each prefix, a basket is reduced to the suffix of frequent items that sort
    after it, and identical suffixes are merged into one weighted row. A prefix whose suffixes total at
    most `items_per_task` items is mined in one task. Larger ones are split into longer prefixes by
    aggregation until each fits. MLlib's FP-growth has no such limit and runs out of memory on a hot item.
    """
    item_counts = basket_items.groupBy("item").count()
    frequent_items = lookup_join(
        basket_items,
        item_counts.filter(col("count") >= min_support),
        ["item"],
        "left_semi",
    )
    # A suffix contains only frequent items, so its length is at most (row count / min_support).
    baskets = frequent_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("tail")
    )
    suffixes = baskets.select(
        F.slice("tail", 1, 0).alias("prefix"), "tail", lit(1).alias("baskets")
    )

    results = []
    while True:
        suffixes = materialize(_extend_prefixes(suffixes))
        group_sizes = suffixes.groupBy("prefix").agg(F.sum(size("tail")).alias("load"))
        hot_prefixes = group_sizes.filter(col("load") > items_per_task)
        if hot_prefixes.isEmpty():
            return union_by_name(
                [*results, _mine_itemsets_in_tasks(suffixes, min_support)]
            )
        hot_prefixes = materialize(hot_prefixes)
        results.append(
            _mine_itemsets_in_tasks(
                lookup_join(suffixes, hot_prefixes, ["prefix"], "left_anti"),
                min_support,
            )
        )
        itemsets, suffixes = _find_frequent_extensions(
            lookup_join(suffixes, hot_prefixes, ["prefix"], "left_semi"), min_support
        )
        results.append(itemsets)


def _extend_prefixes(suffixes: DataFrame) -> DataFrame:
    """Extend each prefix by each item of its suffix, keeping the subsequent items as the new suffix."""
    return (
        suffixes.select("*", posexplode("tail").alias("place", "item"))
        .filter(col("place") + 1 < size("tail"))
        .groupBy(
            concat("prefix", array("item")).alias("prefix"),
            F.slice("tail", col("place") + 2, size("tail")).alias("tail"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def _find_frequent_extensions(
    suffixes: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent one-item extensions of each prefix, and the suffixes pruned to those items."""
    extensions = materialize(
        suffixes.select("prefix", explode("tail").alias("item"), "baskets")
        .groupBy("prefix", "item")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
    frequent_items = extensions.groupBy("prefix").agg(
        collect_list("item").alias("viable")
    )
    pruned_suffix = sort_array(array_intersect("tail", "viable"))
    return (
        extensions.select(concat("prefix", array("item")).alias("items"), "baskets"),
        lookup_join(suffixes, frequent_items, ["prefix"]).select(
            "prefix", pruned_suffix.alias("tail"), "baskets"
        ),
    )


def _mine_itemsets_in_tasks(suffixes: DataFrame, min_support: int) -> DataFrame:
    def mine_prefix_group(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        item_lists = group["tail"].combine_chunks()
        weights = group["baskets"].to_numpy()
        items = item_lists.flatten().unique().sort()
        row_indices = pc.list_parent_indices(item_lists).to_numpy()
        item_codes = pc.index_in(item_lists.flatten(), items).to_numpy()
        prefix = group["prefix"][0].as_py()
        item_values = items.to_pylist()
        itemsets = (
            {
                "items": prefix + [item_values[code] for code in suffix],
                "baskets": support,
            }
            for suffix, support in _mine_itemsets(
                row_indices, item_codes, weights, min_support
            )
        )
        schema = pa.schema({"items": pa.list_(items.type), "baskets": pa.int64()})
        while chunk := list(islice(itemsets, _ITEMSETS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    items_type = suffixes.schema["tail"].dataType.simpleString()
    return suffixes.groupBy("prefix").applyInArrow(
        mine_prefix_group, f"items {items_type}, baskets bigint"
    )


def _mine_itemsets(
    row_indices: np.ndarray,
    item_codes: np.ndarray,
    weights: np.ndarray,
    min_support: int,
) -> Iterator[tuple[list[int], int]]:
    """Yield frequent itemsets with their weighted support. Row `row_indices[i]` contains item `item_codes[i]`."""
    counts = np.bincount(item_codes, weights[row_indices])
    is_frequent = counts[item_codes] >= min_support
    row_indices = row_indices[is_frequent]
    item_codes = item_codes[is_frequent]
    for code in np.flatnonzero(counts >= min_support):
        yield [code], int(counts[code])
        in_suffix = (item_codes > code) & np.isin(
            row_indices, row_indices[item_codes == code], kind="table"
        )
        for suffix, support in _mine_itemsets(
            row_indices[in_suffix], item_codes[in_suffix], weights, min_support
        ):
            yield [code, *suffix], support


register_pickle_by_value(__name__)
