"""The history of the wide-column store: change batches kept as new cell versions.

A history table holds ``table_name, row_key, family, qualifier, version, value, deleted``. Nothing in
it is ever rewritten: each batch appends one row per cell that it changed or removed, so the store
can be read as of any batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.changes import KINDS, apply_changes
from quarry.session import cut_lineage
from quarry.sources.catalog import create_table_as
from quarry.sources.cells import CELL_COLUMNS, CELL_KEY, current_table

HISTORY_COLUMNS = [*CELL_KEY, "version", "value", "deleted"]


def store_as_of(history: DataFrame, version: int | None = None) -> DataFrame:
    """The cells that stood after ``version``, by default the newest one."""
    if version is not None:
        history = history.where(F.col("version") <= version)
    newest = history.groupBy(*CELL_KEY).agg(
        F.max_by(F.struct("value", "deleted"), "version").alias("_v")
    )
    return newest.where(~F.col("_v.deleted")).select(*CELL_KEY, "_v.value")


def changed_cells(before: DataFrame, after: DataFrame, version: int) -> DataFrame:
    """History rows for the cells whose value or presence differs between two stores."""
    old = before.select(*CELL_KEY, F.struct("value").alias("_old"))
    new = after.select(*CELL_KEY, F.struct("value").alias("_new"))
    # A struct tells a cell that holds null from a missing one.
    return (
        old.join(new, CELL_KEY, "full_outer")
        .where(~F.col("_old").eqNullSafe(F.col("_new")))
        .select(
            *CELL_KEY,
            F.lit(version).cast("bigint").alias("version"),
            F.col("_new.value").alias("value"),
            F.col("_new").isNull().alias("deleted"),
        )
    )


def record_batches(
    versions: DataFrame, batches: DataFrame, history: str, quarantine: str
) -> DataFrame:
    """Apply ``batches`` to the store by ascending ``batch_no`` and keep every result.

    Creates the table ``history`` from all stored ``versions`` and appends to it after each batch;
    the batch at position p gets the greatest stored version plus p. Changes of unknown kind go to
    the new table ``quarantine``; an increment that a cell refuses leaves it as it was. Only rows that
    some batch names take part in the work, however large the store is, and in each batch only the
    rows it names: their cells as they first stood, overlaid with what earlier batches recorded.
    """
    spark = versions.sparkSession
    known = F.coalesce(F.col("op").isin(*KINDS), F.lit(False))
    create_table_as(batches.where(~known), quarantine)
    stored = versions.withColumn("deleted", F.lit(False)).select(*HISTORY_COLUMNS)
    create_table_as(stored.distinct(), history)

    last = versions.agg(F.max("version")).first()[0] or 0
    row = ["table_name", "row_key"]
    named = batches.where(known).groupBy(*row).agg(F.collect_set("batch_no").alias("named_by"))
    first = cut_lineage(current_table(versions).join(named, row)).withColumns(
        {"version": F.lit(last).cast("bigint"), "deleted": F.lit(False)}
    )
    numbers = sorted(r["batch_no"] for r in batches.select("batch_no").distinct().collect())
    for position, number in enumerate(numbers, 1):
        batch = batches.where(F.col("batch_no") == number).drop("batch_no")
        stored = first.where(F.array_contains("named_by", number)).select(*HISTORY_COLUMNS)
        recorded = spark.table(history).where(F.col("version") > last)
        recorded = cut_lineage(recorded.join(batch.select(*row), row, "left_semi"))
        before = store_as_of(stored.unionByName(recorded))
        after = apply_changes(before, batch).table.select(*CELL_COLUMNS)
        changed_cells(before, after, last + position).write.mode("append").saveAsTable(history)
    return spark.table(history)
