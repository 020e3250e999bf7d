"""Shop-log reporting: revenue, best sellers, top products and price quantiles.

Sales arrive as typed rows ``line_no, date, year, store, price, product, category`` (see
``quarry.sources.logs.valid_sales``). The year stays text, exactly as the third ``_`` part of the
date, so ``'2019'`` and ``'02019'`` are different years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.arith import exact_sum


def revenue_for_year(sales: DataFrame, year: int) -> DataFrame:
    """One row: the 64-bit sum of prices of the given year, 0 when it has no sale."""
    return sales.where(F.col("year") == F.lit(str(year))).agg(
        F.coalesce(exact_sum("price"), F.lit(0).cast("bigint")).alias("revenue")
    )


def revenue_by_year(sales: DataFrame) -> DataFrame:
    """Per year text: revenue and number of sale lines, in one aggregation."""
    return sales.groupBy("year").agg(
        exact_sum("price").alias("revenue"), F.count(F.lit(1)).alias("n_lines")
    )


def revenue_by_store_year(sales: DataFrame) -> DataFrame:
    """Per (store, year text): revenue and number of sale lines."""
    return sales.groupBy("store", "year").agg(
        exact_sum("price").alias("revenue"), F.count(F.lit(1)).alias("n_lines")
    )


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Per category text: revenue, and ``line`` = ``category:revenue`` as the text sink has it."""
    return (
        sales.groupBy("category")
        .agg(exact_sum("price").alias("revenue"))
        .select(
            "category", "revenue",
            F.concat_ws(":", "category", F.col("revenue").cast("string")).alias("line"),
        )
    )


def product_line_counts(sales: DataFrame) -> DataFrame:
    """Number of sale lines per (category, product)."""
    return sales.groupBy("category", "product").agg(F.count(F.lit(1)).alias("n_lines"))


def best_seller_by_category(sales: DataFrame) -> DataFrame:
    """Per category, the product on the most lines; ties go to the smallest product text.

    A second aggregation over the (category, product) counts picks the winner with ``max_by``
    on (count, reversed name), so no category is ever sorted as a whole.
    """
    counts = product_line_counts(sales)
    best = F.min(F.struct((-F.col("n_lines")).alias("neg"), F.col("product").alias("product")))
    return counts.groupBy("category").agg(best.alias("_b")).select(
        "category",
        F.col("_b.product").alias("product"),
        (-F.col("_b.neg")).alias("n_lines"),
    )


def top_products_by_category(sales: DataFrame, k: int = 3) -> DataFrame:
    """The k products with most lines per category (count desc, product asc), ranked from 1.

    ``row_number() <= k`` over a per-category window is planned with a group limit that keeps
    only k rows per category in each task before the shuffle.
    """
    counts = product_line_counts(sales)
    w = Window.partitionBy("category").orderBy(F.col("n_lines").desc(), F.col("product").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int").alias("rank"), "product", "n_lines")
    )


def sales_of_year(sales: DataFrame, year: int) -> DataFrame:
    """The year's sale lines with store, product and price."""
    return sales.where(F.col("year") == F.lit(str(year))).select(
        "line_no", "store", "product", "price"
    )


def approx_price_quantiles_by_category(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: exact line count and approximate median and 90th percentile of price.

    ``percentile_approx`` is a mergeable sketch whose rank error is at most 1 / accuracy of
    the category's size, and it returns prices that occur in the data.
    """
    return sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "category", "n_lines",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
    )
