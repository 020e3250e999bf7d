"""Dense positions in a total order, computed without funnelling rows through one task.

A window with no ``partitionBy`` sends every row to a single task. Instead the rows are range
partitioned and sorted by Spark, the sorted result is checkpointed so its partitions are fixed,
and each row's position is its index inside its partition plus the number of rows in all earlier
partitions. The per-partition counts form a table with one row per partition, a size bounded by
the partition count rather than by the data, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in its low 33 bits


def with_position(
    df: DataFrame, order: list[Column | str], name: str = "pos", base: int = 0
) -> DataFrame:
    """Add ``name``: the row's position in ``order`` (which should be total), starting at ``base``.

    Positions are dense, unique and gapless.
    """
    ordered = cut_lineage(df.orderBy(*order))
    tagged = ordered.withColumn("_id", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_id", _LOCAL_BITS)).withColumn(
        "_local", F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum over it is tiny, whatever the data size.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(base))
        .drop("_id", "_part", "_local", "_offset")
    )


def ranked(df: DataFrame, order: list[Column | str], name: str = "rank") -> DataFrame:
    """Add a 1-based ``int`` rank in ``order``: no gaps and no shared ranks."""
    return with_position(df, order, name, base=1).withColumn(name, F.col(name).cast("int"))
