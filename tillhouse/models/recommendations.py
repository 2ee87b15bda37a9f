"""Product recommendations using cluster-based collaborative filtering.

Customers are clustered by spherical k-means on their purchase history, and the full catalogue is ranked
for each cluster. Cost scales with the number of purchases, since there is no product-product or
customer-product cross join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sqrt,
    struct,
    transform,
)

from tillhouse.analytics.timeline import get_lookback_date
from tillhouse.operators.groups import top_n_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.spines import explode_sequence
from tillhouse.scratch import materialize

NUM_CLUSTERS = 32
NUM_ITERATIONS = 3

_PURCHASE_KEY = ["customer_id", "stock_code"]


def recommend(items: DataFrame, top_n: int = 10) -> DataFrame:
    """Return `customer_id, offer_rank, stock_code, score` for each customer's top unpurchased products.

    `items` is the materialized output of `basket_items`. A product's score is its buyer count in the
    customer's cluster, with ties broken by highest overall buyer count. A customer gets fewer than
    `top_n` recommendations only if no other unpurchased products remain.
    """
    purchases = materialize(
        items.groupBy(*_PURCHASE_KEY).agg(count("*").alias("invoices"))
    )
    customers = _cluster_customers(_build_purchase_vectors(purchases))
    by_product = lookup_join(purchases, customers, ["customer_id"]).groupBy(
        "stock_code"
    )
    products = materialize(
        by_product.agg(
            count("*").alias("buyers"),
            _aggregate_per_cluster("count_if(cluster = {n})").alias("scores"),
        )
    )
    catalogue_size = max(products.count(), 1)
    scores = products.select(
        "stock_code", "buyers", posexplode("scores").alias("cluster", "score")
    )
    ranking = number_rows(
        scores, "entry", ["cluster", desc("score"), desc("buyers"), "stock_code"]
    )

    # Take the cluster's top `owned + top_n` products so enough remain after excluding past purchases.
    positions = explode_sequence(
        customers, least(col("owned") + top_n, lit(catalogue_size)), "place"
    )
    join_key = col("cluster").cast("bigint") * catalogue_size + col("place")
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast `positions`.
    candidates = lookup_join(
        positions.select("customer_id", join_key.alias("entry")).hint("merge"),
        ranking,
        ["entry"],
    )
    unpurchased = candidates.join(purchases.hint("merge"), _PURCHASE_KEY, "left_anti")
    recommendations = top_n_per_key(
        unpurchased, ["customer_id"], ["entry"], top_n, "offer_rank"
    )
    return recommendations.select(
        "customer_id", "offer_rank", "stock_code", col("score").cast("double")
    )


def backtest_recommendations(items: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Recommend as of `horizon_days` before the last sale and flag holdout purchases in `bought_later`."""
    items = materialize(items)
    is_training = col("full_date") <= get_lookback_date(items, horizon_days)
    holdout = (
        items.filter(~is_training)
        .select(*_PURCHASE_KEY)
        .distinct()
        .withColumn("bought_later", lit(True))
    )
    offers = recommend(items.filter(is_training))
    return (
        offers.join(holdout, _PURCHASE_KEY, "left")
        .fillna(False)
        .select(*offers.columns, "bought_later")
    )


def _build_purchase_vectors(purchases: DataFrame) -> DataFrame:
    """Build an L2-normalized purchase vector per customer, downweighting popular products.

    Weights are scaled to integers so that sums are order-independent and clustering is deterministic.
    """
    buyer_counts = purchases.groupBy("stock_code").agg(count("*").alias("buyers"))
    raw_weight = ceil(1000 * sqrt(col("invoices") / col("buyers")))
    weighted = lookup_join(purchases, buyer_counts, ["stock_code"]).withColumn(
        "weight", raw_weight
    )
    norms = weighted.groupBy("customer_id").agg(
        expr("sqrt(sum(weight * weight)) AS length")
    )
    normalized_weight = ceil(1000 * col("weight") / col("length")).alias("weight")
    return materialize(
        lookup_join(weighted, norms, ["customer_id"]).select(
            *_PURCHASE_KEY, normalized_weight
        )
    )


def _cluster_customers(purchase_vectors: DataFrame) -> DataFrame:
    """Run spherical k-means with hash-based initialization and return `customer_id, cluster, owned`."""
    assigned = purchase_vectors.withColumn(
        "cluster", pmod(F.hash("customer_id"), lit(NUM_CLUSTERS))
    )
    for _ in range(NUM_ITERATIONS):
        weight_sums = _aggregate_per_cluster("sum(if(cluster = {n}, weight, 0))").alias(
            "centre"
        )
        centroids = materialize(assigned.groupBy("stock_code").agg(weight_sums))
        (sq_norms,) = centroids.agg(
            _aggregate_per_cluster(
                "sum(CAST(centre[{n}] AS decimal(18)) * centre[{n}])"
            )
        ).first()
        # Avoid a broadcast: centroids are mostly zeros, so their on-disk size understates their memory use.
        scored = (
            lookup_join(assigned.hint("merge"), centroids, ["stock_code"])
            .groupBy("customer_id", "cluster")
            .agg(
                _aggregate_per_cluster("sum(weight * centre[{n}])").alias("products"),
                expr("sum(weight * weight) AS square"),
                count("*").alias("owned"),
            )
        )
        nearest = _nearest_cluster([float(sq_norm or 0) for sq_norm in sq_norms])
        customers = materialize(
            scored.select("customer_id", nearest.alias("cluster"), "owned")
        )
        assigned = lookup_join(purchase_vectors, customers, ["customer_id"])
    return customers


def _nearest_cluster(centroid_sq_norms: list[float]) -> Column:
    """Return the cluster with the highest cosine similarity to the customer.

    Customers are excluded from their own centroid; otherwise they would rarely be reassigned.
    """

    def score_cluster(dot_product: Column, cluster_id: Column) -> Column:
        is_assigned = (cluster_id == col("cluster")).cast("int")
        sq_norm = lit(centroid_sq_norms)[cluster_id] - is_assigned * (
            2 * dot_product - col("square")
        )
        similarity = (dot_product - is_assigned * col("square")) / sqrt(
            greatest(sq_norm, lit(1.0))
        )
        return struct(similarity.alias("nearness"), cluster_id.alias("number"))

    return array_max(transform("products", score_cluster))["number"]


def _aggregate_per_cluster(sql_template: str) -> Column:
    return expr(
        f"array({', '.join(sql_template.format(n=n) for n in range(NUM_CLUSTERS))})"
    )
