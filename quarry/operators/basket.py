"""Products that the same clients buy.

Pairing everything that a client bought grows with the square of their purchases, and a shop has a
few clients, such as a counter till, that bought nearly everything. So only clients with few
products have theirs paired. What the others add to a pair follows from the sets of such clients
that each product has: products with equal sets form a class, any two members of two classes share
the same number of large clients, and of every class only the few first products can make a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Clients with more products than this are counted through classes instead of pairs.
PAIRED_PRODUCTS = 200


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The first ``k`` partners of each product, ranked."""
    order = Window.partitionBy("product_id").orderBy(F.desc("n_clients"), "other_product_id")
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("product_id", "rank", "other_product_id", "n_clients")
    )


def also_bought(sales: DataFrame, k: int = 5, paired_products: int = PAIRED_PRODUCTS) -> DataFrame:
    """For every product, the ``k`` others that most of its buyers also bought.

    Returns ``product_id, rank, other_product_id, n_clients``, ordered by the number of clients
    who bought both, then by product id. Sales without a client or product do not count, repeated
    ones count once, and a product whose buyers bought nothing else has no rows. The outcome does
    not depend on ``paired_products``, which only bounds how many rows one sale can turn into.
    """
    bought = (
        sales.select("client_id", "product_id")
        .where("client_id is not null and product_id is not null")
        .distinct()
    )
    large = (
        bought.groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > paired_products)
        .select("client_id")
    )
    few = bought.join(large, "client_id", "left_anti")
    paired = (
        few.join(few.withColumnRenamed("product_id", "other_product_id"), "client_id")
        .where("product_id != other_product_id")
        .groupBy("product_id", "other_product_id")
        .agg(F.count(F.lit(1)).alias("n_few"))
    )

    # Classes: products by the set of large clients who bought them.
    members = (
        bought.join(large, "client_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list("client_id")).alias("clients"))
    )
    sets = members.select("clients").distinct()
    listed = sets.select("clients", F.explode("clients").alias("client_id"))
    shared = (
        listed.join(listed.withColumnRenamed("clients", "other_clients"), "client_id")
        .groupBy("clients", "other_clients")
        .agg(F.count(F.lit(1)).alias("n_clients"))
    )
    # One more than k, since a product is not its own partner.
    in_class = Window.partitionBy("clients").orderBy("product_id")
    first = members.withColumn("at", F.row_number().over(in_class)).where(F.col("at") <= k + 1)
    by_class = (
        shared.join(
            first.select(
                F.col("clients").alias("other_clients"),
                F.col("product_id").alias("other_product_id"),
            ),
            "other_clients",
        )
        .withColumn(
            "at",
            F.row_number().over(
                Window.partitionBy("clients").orderBy(F.desc("n_clients"), "other_product_id")
            ),
        )
        .where(F.col("at") <= k + 1)
    )
    through_large = (
        members.join(by_class.select("clients", "other_product_id", "n_clients"), "clients")
        .where("product_id != other_product_id")
        .select("product_id", "other_product_id", "n_clients")
    )

    # A pair with buyers of both kinds: its full count is at least the one it has by class.
    sides = [
        members.select(F.col("product_id").alias(c), F.col("clients").alias(f"{c}_clients"))
        for c in ("product_id", "other_product_id")
    ]
    both = F.size(F.array_intersect("product_id_clients", "other_product_id_clients"))
    full = (
        paired.join(sides[0], "product_id", "left")
        .join(sides[1], "other_product_id", "left")
        .select(
            "product_id",
            "other_product_id",
            (F.col("n_few") + F.when(both > 0, both).otherwise(0)).alias("n_clients"),
        )
    )
    pairs = (
        full.unionByName(through_large)
        .groupBy("product_id", "other_product_id")
        .agg(F.max("n_clients").alias("n_clients"))
    )
    return _best(pairs, k)
