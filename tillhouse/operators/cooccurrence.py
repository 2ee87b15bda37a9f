"""Exact item co-occurrence counts, without exploding each basket into one row per pair."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.groups import top_n_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently, register_pickle_by_value

ITEMS_PER_STRIPE = 512
BASKETS_PER_TASK = 200_000


def count_frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    stripe_items: int = ITEMS_PER_STRIPE,
    task_baskets: int = BASKETS_PER_TASK,
) -> DataFrame:
    """Return `item, partner, baskets, item_baskets, partner_baskets` for the frequent pairs.

    `basket_items` is a materialized DataFrame of distinct `basket, item` rows. A pair is returned,
    with `item < partner`, if it occurs in at least `min_baskets` baskets.

    Uses the "stripes" method (Lin and Dyer, "Data-Intensive Text Processing with MapReduce", 2010).
    A stripe holds an item and an array of the items that sort after it in the same basket. Stripes are
    partitioned by item, and each task counts pairs and emits only the frequent ones. Stripes are capped
    at roughly `stripe_items` items. Items in more than `task_baskets` baskets are salted across tasks
    and their partial counts summed. Both limits affect only performance, never the result.
    """
    item_counts = basket_items.groupBy("item").agg(count("*").alias("item_baskets"))
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    frequent_items, wide_baskets = run_concurrently(
        basket_items.sparkSession,
        lambda: materialize(item_counts.filter(col("item_baskets") >= min_baskets)),
        lambda: materialize(basket_sizes.filter(col("size") > stripe_items)),
    )

    num_salts = ceil(col("item_baskets") / task_baskets)
    salted_items = lookup_join(basket_items, frequent_items, ["item"]).select(
        "basket",
        "item",
        pmod(xxhash64("basket"), num_salts).alias("salt"),
        # Tasks see only partial counts for an item with multiple salts, so they cannot prune its pairs.
        when(num_salts > 1, 1).otherwise(min_baskets).alias("floor"),
    )
    if wide_baskets.isEmpty():
        partial_counts = _count_stripe_pairs(_build_narrow_stripes(salted_items))
    else:
        partial_counts = _count_pairs_with_wide_baskets(
            salted_items, wide_baskets, min_baskets, stripe_items
        )

    frequent_pairs = _sum_pair_counts(partial_counts).filter(
        col("baskets") >= min_baskets
    )
    partner_counts = frequent_items.toDF("partner", "partner_baskets")
    return lookup_join(
        lookup_join(frequent_pairs, frequent_items, ["item"]),
        partner_counts,
        ["partner"],
    ).select("item", "partner", "baskets", "item_baskets", "partner_baskets")


def _count_pairs_with_wide_baskets(
    salted_items: DataFrame,
    wide_baskets: DataFrame,
    min_baskets: int,
    stripe_items: int,
) -> DataFrame:
    """Count pairs, using prefix filtering to avoid quadratic cost on very large baskets.

    Each item's `min_baskets - 1` largest wide baskets are deferred during candidate generation. A
    frequent pair is still found in its smallest shared basket, which cannot be deferred for either
    item. The deferred baskets are then counted only for candidate pairs. See Chaudhuri et al., "A
    Primitive Operator for Similarity Joins in Data Cleaning" (2006).
    """
    join_keys = ["basket", "item"]
    wide = materialize(lookup_join(salted_items, wide_baskets, ["basket"]))
    widest = top_n_per_key(
        wide, ["item"], [desc("size"), "basket"], min_baskets - 1, "place"
    )
    deferred = materialize(widest.select(*join_keys))
    prefix_items = wide.join(deferred, join_keys, "left_anti")

    overrides = wide.select("item", lit(1).alias("wide_floor")).distinct()
    narrow = lookup_join(
        lookup_join(salted_items, wide_baskets, ["basket"], "left_anti"),
        overrides,
        ["item"],
        "left",
    )
    narrow = narrow.withColumn("floor", coalesce("wide_floor", "floor"))
    stripes = union_by_name(
        [_build_narrow_stripes(narrow), _build_wide_stripes(prefix_items, stripe_items)]
    )
    candidate_counts = materialize(_sum_pair_counts(_count_stripe_pairs(stripes)))

    def select_as_partners(df: DataFrame) -> DataFrame:
        return df.select("basket", col("item").alias("partner"))

    candidate_pairs = candidate_counts.withColumn("baskets", lit(1))
    deferred_by_item = lookup_join(candidate_pairs, deferred, ["item"])
    deferred_by_partner = lookup_join(
        candidate_pairs, select_as_partners(deferred), ["partner"]
    )
    return union_by_name(
        [
            candidate_counts,
            lookup_join(
                deferred_by_item,
                select_as_partners(wide),
                ["basket", "partner"],
                "left_semi",
            ),
            lookup_join(deferred_by_partner, prefix_items, join_keys, "left_semi"),
        ]
    )


def _build_narrow_stripes(salted_items: DataFrame) -> DataFrame:
    sorted_items = sort_array(collect_list(struct("item", "salt", "floor")))
    baskets = salted_items.groupBy("basket").agg(sorted_items.alias("members"))
    partners = F.slice("items", col("place") + 2, size("items"))
    return (
        baskets.withColumn("items", col("members.item"))
        .select("items", posexplode("members").alias("place", "member"))
        .select("member.*", partners.alias("partners"))
    )


def _build_wide_stripes(salted_items: DataFrame, stripe_items: int) -> DataFrame:
    num_chunks = ceil(col("size") / stripe_items)
    chunk_id = pmod(xxhash64("item"), num_chunks).alias("piece")
    chunks = salted_items.groupBy("basket", chunk_id).agg(
        collect_list("item").alias("items")
    )
    replicated = salted_items.withColumn(
        "piece", explode(sequence(lit(0), num_chunks - 1))
    )
    partners = F.filter("items", lambda partner: partner > col("item"))
    return lookup_join(replicated, chunks, ["basket", "piece"]).select(
        "item", "salt", lit(1).alias("floor"), partners.alias("partners")
    )


def _count_stripe_pairs(stripes: DataFrame) -> DataFrame:
    item_type = stripes.schema["item"].dataType.simpleString()
    return (
        stripes.filter(size("partners") > 0)
        .repartition("item", "salt")
        .sortWithinPartitions("item")
        .mapInArrow(
            _count_sorted_stripes,
            f"item {item_type}, partner {item_type}, baskets bigint",
        )
    )


def _count_sorted_stripes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count pairs in stripes sorted by item, retaining only the current item's counts between batches."""

    def filter_frequent(counts: pa.Table) -> list[pa.RecordBatch]:
        frequent_pairs = counts.filter(
            pc.greater_equal(counts["baskets"], counts["floor"])
        )
        return frequent_pairs.select(["item", "partner", "baskets"]).to_batches()

    pending: list[pa.Table] = []
    for batch in filter(len, batches):
        partners = batch["partners"].flatten()
        parent_rows = batch.select(["item", "floor"]).take(
            pc.list_parent_indices(batch["partners"])
        )
        pairs = parent_rows.append_column("partner", partners)
        unit_counts = pa.table(pairs.append_column("baskets", pa.repeat(1, len(pairs))))
        groups = pa.concat_tables([*pending, unit_counts]).group_by(
            pairs.column_names, use_threads=False
        )
        counts = groups.aggregate([("baskets", "sum")]).rename_columns(
            unit_counts.column_names
        )
        is_current = pc.equal(counts["item"], batch["item"][-1])
        yield from filter_frequent(counts.filter(pc.invert(is_current)))
        pending = [counts.filter(is_current).cast(unit_counts.schema)]
    for counts in pending:
        yield from filter_frequent(counts)


def _sum_pair_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("item", "partner").agg(
        F.sum("baskets").alias("baskets")
    )


register_pickle_by_value(__name__)
