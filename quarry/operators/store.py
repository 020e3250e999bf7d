"""Sales stored in keyed tables: label lookups through the product and category dimensions,
counts per category, audits, enriched inserts and catalogue prices.

Facts (``sale_records``) grow with the business; the two dimensions are fixed-size catalogues.
Joins are written as plain equi-joins so adaptive execution can broadcast a dimension when its
measured size is under the broadcast threshold and fall back to a shuffle join otherwise.
Counting jobs aggregate the facts per product before joining, so the join sees one row per
product rather than one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

SALE_COLUMNS = ["sale_id", "client_id", "product_id", "store_id", "sale_date"]


def product_labels(products: DataFrame, categories: DataFrame) -> DataFrame:
    """``product_id, category_id, label, category_known`` for every product."""
    cats = categories.select(
        "category_id", "label", F.lit(True).alias("category_known")
    )
    return products.select("product_id", "category_id").join(cats, "category_id", "left").select(
        "product_id", "category_id", "label",
        F.coalesce("category_known", F.lit(False)).alias("category_known"),
    )


def denormalize_sales(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every sale with ``label`` resolved through product and category (null when unresolved).

    The stored label column is replaced.
    """
    labels = product_labels(products, categories).select("product_id", "label")
    return sales.select(*SALE_COLUMNS).join(labels, "product_id", "left").select(
        *SALE_COLUMNS, "label"
    )


def sale_label_audit(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales whose stored, non-null label differs from the resolved one (or resolves to null)."""
    labels = product_labels(products, categories).select(
        "product_id", F.col("label").alias("resolved_label")
    )
    stored = sales.where(F.col("label").isNotNull()).select(
        "sale_id", "product_id", F.col("label").alias("stored_label")
    )
    joined = stored.join(labels, "product_id", "left")
    return joined.where(
        F.col("resolved_label").isNull() | (F.col("stored_label") != F.col("resolved_label"))
    ).select("sale_id", "stored_label", "resolved_label")


def sales_count_by_category(
    sales: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Sales per category label, losing no sale whose links are broken.

    Unresolvable links fall back to the best text available: the category id when the category
    is unknown, ``'none'`` when the product has no category, the product id when the product is
    unknown, and ``''`` when the category's label is null. Sales without a product id are not
    counted. Equal group texts merge.
    """
    per_product = (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    prods = products.select("product_id", "category_id", F.lit(True).alias("_product_known"))
    cats = categories.select("category_id", "label", F.lit(True).alias("_category_known"))
    joined = per_product.join(prods, "product_id", "left").join(cats, "category_id", "left")
    group = (
        F.when(F.col("_product_known").isNull(), F.col("product_id"))
        .when(F.col("category_id").isNull(), F.lit("none"))
        .when(F.col("_category_known").isNull(), F.col("category_id"))
        .otherwise(F.coalesce(F.col("label"), F.lit("")))
    )
    return joined.groupBy(group.alias("category")).agg(F.sum("n").alias("n_sales"))


def sales_count_denormalized(sales: DataFrame) -> DataFrame:
    """Sales per stored label text, no join; unlabelled sales are skipped."""
    return (
        sales.where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_sales"))
    )


def enrich_sales(
    incoming: DataFrame, products: DataFrame, categories: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split incoming sales into (accepted with label, rejected with reason).

    A sale is accepted when its product is known and that product's category is known.
    """
    labels = product_labels(products, categories).withColumn("_product_known", F.lit(True))
    joined = incoming.select(*SALE_COLUMNS).join(labels, "product_id", "left")
    reason = (
        F.when(F.col("product_id").isNull(), F.lit("null product_id"))
        .when(F.col("_product_known").isNull(), F.lit("unknown product"))
        .when(~F.col("category_known"), F.lit("unknown category"))
    )
    # Both outputs read the joined rows from here, so the join runs once.
    tagged = cut_lineage(joined.withColumn("reason", reason))
    accepted = tagged.where(F.col("reason").isNull()).select(*SALE_COLUMNS, "label")
    rejected = tagged.where(F.col("reason").isNotNull()).select("sale_id", "reason")
    return accepted, rejected


def upsert_by_key(existing: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``incoming`` replace rows of ``existing`` with the same key; others are kept."""
    kept = existing.join(incoming.select(*key), key, "left_anti")
    return kept.unionByName(incoming.select(*existing.columns))


def lookup_price(names: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue price of each distinct requested ``product_id``; -1.0 when unknown or null."""
    wanted = names.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return wanted.join(products.select("product_id", "price"), "product_id", "left").select(
        "product_id", F.coalesce("price", F.lit(-1.0)).alias("price")
    )


def weighted_average_price(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: price averaged over its products weighted by their number of sales.

    ``total_weight`` is the weight sum over products with a price; ``avg_price`` is null when it
    is 0.
    """
    weights = (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    priced = products.where(F.col("category_id").isNotNull()).join(weights, "product_id", "left")
    w = F.when(F.col("price").isNotNull(), F.coalesce(F.col("w"), F.lit(0)))
    agg = priced.groupBy("category_id").agg(
        F.sum(F.col("price") * w).alias("_pw"),
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("total_weight"),
    )
    return agg.select(
        "category_id",
        F.when(F.col("total_weight") > 0, F.col("_pw") / F.col("total_weight")).alias("avg_price"),
        "total_weight",
    )


def price_range(products: DataFrame, lo: float, hi: float) -> DataFrame:
    """Products with ``lo < price < hi``; both bounds strict."""
    return products.where((F.col("price") > lo) & (F.col("price") < hi)).select(
        "product_id", "name", "price"
    )


def apply_discount(products: DataFrame, percent: float) -> DataFrame:
    """Every price times ``(100 - percent) / 100``, unrounded and unchecked; null stays null."""
    factor = (100.0 - percent) / 100.0
    return products.select("product_id", "name", (F.col("price") * F.lit(factor)).alias("price"))
