"""Batches of changes to the wide-column store: puts, deletes, appends and increments.

A batch holds rows ``change_seq, table_name, row_key, op, family, qualifier, value``. The store
applies a batch in fixed phases over the whole batch, whatever the sequence numbers say:

1. appends and increments (per cell in ``change_seq`` order),
2. puts (per cell the greatest ``change_seq`` wins; a null value means "not supplied"),
3. deletes (whole rows, whole families or single cells; deleting something absent does nothing).

Phases 1 and 2 reduce the batch to one row per cell with a single aggregation (partial
aggregation collapses a hot cell in each task before the shuffle) and meet the current cells in
one outer join on the cell key. The current cells leave their own per-cell aggregation already
hash partitioned on that key, so only the batch side is shuffled for the join. Deletes are one
anti-join on ``(table_name, row_key)`` with the family and qualifier tests as join conditions;
adaptive execution broadcasts the deletes when they are small.

Only a cell that receives both appends and increments needs its changes folded in order; it is
folded with Spark's ``aggregate`` higher-order function. Cells with only increments are summed
and cells with only appends concatenated, so a counter with millions of increments never becomes
a list.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.arith import exact_add, narrow, wide, wide_sum
from quarry.functions.text import INT_PATTERN, int64_or_null
from quarry.sources.cells import CELL_COLUMNS, CELL_KEY

KINDS = ("put", "delete", "append", "increment")


@dataclass
class ChangeResult:
    """Result of applying a batch: the new table and the changes set aside."""

    table: DataFrame
    rejected_increments: DataFrame
    quarantined: DataFrame


def _lambda_int(c: Column) -> Column:
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def _fold_step(acc: Column, x: Column) -> Column:
    """Apply one append or increment to the state ``(exists, text)`` of a cell."""
    text = acc["text"]
    exists = acc["exists"]
    is_append = x["op"] == F.lit("append")
    delta = _lambda_int(x["value"])
    base = F.when(exists, _lambda_int(text)).otherwise(F.lit(0).cast("bigint"))
    inc_ok = delta.isNotNull() & base.isNotNull()
    new_text = (
        F.when(is_append, F.concat(F.coalesce(text, F.lit("")), F.coalesce(x["value"], F.lit(""))))
        .when(inc_ok, exact_add(base, delta).cast("string"))
        .otherwise(text)
    )
    new_exists = exists | is_append | inc_ok
    return F.struct(new_exists.alias("exists"), new_text.alias("text"))


def _delete_changes(changes: DataFrame) -> DataFrame:
    dels = changes.where(F.col("op") == "delete")
    # A qualifier without a family names nothing, so it deletes nothing.
    return dels.where(~(F.col("family").isNull() & F.col("qualifier").isNotNull())).select(
        F.col("table_name").alias("_d_table"),
        F.col("row_key").alias("_d_row"),
        F.col("family").alias("_d_family"),
        F.col("qualifier").alias("_d_qualifier"),
    )


def delete_matching(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Cells left after the batch's deletes."""
    d = _delete_changes(changes)
    cond = (
        (F.col("table_name") == F.col("_d_table"))
        & (F.col("row_key") == F.col("_d_row"))
        & (F.col("_d_family").isNull() | (F.col("family") == F.col("_d_family")))
        & (F.col("_d_qualifier").isNull() | (F.col("qualifier") == F.col("_d_qualifier")))
    )
    return cells.join(d, cond, "left_anti")


def apply_changes(
    current: DataFrame, changes: DataFrame, kinds: Iterable[str] = KINDS
) -> ChangeResult:
    """Apply the changes of the given ``kinds`` in the store's phase order.

    ``current`` holds the current cells (``table_name, row_key, family, qualifier, value``).
    Changes whose op is not exactly one of the four kinds are quarantined; with fewer ``kinds``
    the other known kinds are simply not applied. Increments whose value is not an integer, or
    whose cell's current value is not an integer, are rejected and leave the cell unchanged.
    """
    kinds = set(kinds)
    op = F.col("op")
    quarantined = changes.where(op.isNull() | ~op.isin(*KINDS))
    cell_named = F.col("family").isNotNull() & F.col("qualifier").isNotNull()

    phase12 = {"put", "append", "increment"} & kinds
    cells = current.select(*CELL_COLUMNS)
    rejected = changes.limit(0).select("change_seq", *CELL_KEY, "value", F.lit("").alias("reason"))

    if phase12:
        ops = changes.where(op.isin(*phase12) & cell_named)
        ops = ops.where((op != "put") | F.col("value").isNotNull())
        ops = ops.withColumn("_delta", F.when(op == "increment", int64_or_null("value")))

        # Cells receiving both appends and increments are folded in order; find them first.
        fold_cells = (
            ops.where(op.isin("append", "increment"))
            .groupBy(*CELL_KEY)
            .agg(
                (F.max((op == "append").cast("int")) * F.max((op == "increment").cast("int")))
                .alias("_mixed")
            )
            .where(F.col("_mixed") == 1)
        )
        ops = ops.join(fold_cells, CELL_KEY, "left").withColumn(
            "_mixed", F.coalesce(F.col("_mixed") == 1, F.lit(False))
        )

        is_put = op == "put"
        plain_inc = (op == "increment") & ~F.col("_mixed")
        plain_app = (op == "append") & ~F.col("_mixed")
        # The batch is reduced to one row per cell first (partial aggregation collapses a hot
        # cell in each task), then outer-joined to the current cells on the cell key. The
        # current cells come out of their own per-cell aggregation already partitioned on that
        # key, so the join shuffles only the batch side, never the store again.
        per_cell = ops.groupBy(*CELL_KEY).agg(
            wide_sum(F.when(plain_inc, F.col("_delta"))).alias("_inc_sum"),
            F.count_if(plain_inc & F.col("_delta").isNotNull()).alias("_n_inc"),
            F.count_if(plain_app).alias("_n_app"),
            F.collect_list(F.when(plain_app, F.struct("change_seq", "value"))).alias("_apps"),
            F.collect_list(
                F.when(F.col("_mixed"), F.struct("change_seq", "op", "value"))
            ).alias("_folds"),
            F.count_if(is_put).alias("_n_put"),
            F.max_by(F.when(is_put, F.col("value")), F.when(is_put, F.col("change_seq"))).alias(
                "_put"
            ),
        )
        agg = cells.select(
            *CELL_KEY, F.col("value").alias("_cur"), F.lit(1).alias("_n_cur")
        ).join(per_cell, CELL_KEY, "full_outer").select(
            *CELL_KEY,
            "_cur",
            F.coalesce("_n_cur", F.lit(0)).alias("_n_cur"),
            F.coalesce("_inc_sum", F.lit(0)).alias("_inc_sum"),
            F.coalesce("_n_inc", F.lit(0).cast("bigint")).alias("_n_inc"),
            F.coalesce("_n_app", F.lit(0).cast("bigint")).alias("_n_app"),
            F.coalesce("_apps", F.array().cast("array<struct<change_seq:bigint,value:string>>"))
            .alias("_apps"),
            F.coalesce(
                "_folds", F.array().cast("array<struct<change_seq:bigint,op:string,value:string>>")
            ).alias("_folds"),
            F.coalesce("_n_put", F.lit(0).cast("bigint")).alias("_n_put"),
            "_put",
        )

        has_cur = F.col("_n_cur") > 0
        cur_int = int64_or_null("_cur")
        appended = F.concat(
            F.coalesce(F.col("_cur"), F.lit("")),
            F.array_join(F.transform(F.sort_array("_apps"), lambda x: x["value"]), ""),
        )
        inc_ok = (F.col("_n_inc") > 0) & (~has_cur | cur_int.isNotNull())
        # Only the new value has to fit 64 bits, not the sum of the increments.
        incremented = narrow(
            F.coalesce(wide(cur_int), F.lit(0)) + F.col("_inc_sum"), "increment"
        ).cast("string")
        folded = F.aggregate(
            F.sort_array("_folds"),
            F.struct(has_cur.alias("exists"), F.col("_cur").alias("text")),
            _fold_step,
        )
        has_folds = F.size("_folds") > 0
        phase1_text = (
            F.when(has_folds, folded["text"])
            .when(F.col("_n_app") > 0, appended)
            .when(inc_ok, incremented)
            .otherwise(F.col("_cur"))
        )
        phase1_exists = (
            F.when(has_folds, folded["exists"])
            .otherwise(has_cur | (F.col("_n_app") > 0) | inc_ok)
        )
        has_put = F.col("_n_put") > 0
        result = agg.where(phase1_exists | has_put).select(
            *CELL_KEY, F.when(has_put, F.col("_put")).otherwise(phase1_text).alias("value")
        )

        if "increment" in kinds:
            rejected = _rejected_increments(ops, agg)
    else:
        result = cells

    if "delete" in kinds:
        result = delete_matching(result, changes)

    return ChangeResult(result.select(*CELL_COLUMNS), rejected, quarantined)


def _rejected_increments(ops: DataFrame, agg: DataFrame) -> DataFrame:
    """Increments that could not be applied, with the reason.

    A value that is not an integer is always rejected. A valid increment is rejected when the
    cell it targets held a non-integer when it came to be applied: for plainly incremented cells
    that is the current value; for folded cells it is replayed from the fold's order.
    """
    incs = ops.where(F.col("op") == "increment")
    bad_value = incs.where(F.col("_delta").isNull()).select(
        "change_seq", *CELL_KEY, "value", F.lit("value is not an integer").alias("reason")
    )
    bad_cells = agg.where(
        (F.col("_n_cur") > 0) & int64_or_null("_cur").isNull() & (F.col("_n_inc") > 0)
    ).select(*CELL_KEY)
    bad_target = (
        incs.where(F.col("_delta").isNotNull() & ~F.col("_mixed"))
        .join(bad_cells, CELL_KEY, "left_semi")
        .select("change_seq", *CELL_KEY, "value", F.lit("cell is not an integer").alias("reason"))
    )
    folded = agg.where(F.size("_folds") > 0).select(
        *CELL_KEY,
        F.aggregate(
            F.sort_array("_folds"),
            F.struct(
                (F.col("_n_cur") > 0).alias("exists"),
                F.col("_cur").alias("text"),
                F.array().cast("array<bigint>").alias("bad"),
            ),
            lambda acc, x: _fold_with_rejects(acc, x),
        )["bad"].alias("_bad"),
    )
    bad_fold = folded.select(*CELL_KEY, F.explode("_bad").alias("change_seq")).join(
        incs.select("change_seq", "value", "_delta"), "change_seq"
    ).where(F.col("_delta").isNotNull()).select(
        "change_seq", *CELL_KEY, "value", F.lit("cell is not an integer").alias("reason")
    )
    return bad_value.unionByName(bad_target).unionByName(bad_fold)


def _fold_with_rejects(acc: Column, x: Column) -> Column:
    step = _fold_step(F.struct(acc["exists"].alias("exists"), acc["text"].alias("text")), x)
    delta = _lambda_int(x["value"])
    base = F.when(acc["exists"], _lambda_int(acc["text"])).otherwise(F.lit(0).cast("bigint"))
    refused = (x["op"] == F.lit("increment")) & delta.isNotNull() & base.isNull()
    bad = F.when(refused, F.concat(acc["bad"], F.array(x["change_seq"]))).otherwise(acc["bad"])
    return F.struct(step["exists"].alias("exists"), step["text"].alias("text"), bad.alias("bad"))


def upsert_cells(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply only the batch's puts."""
    return apply_changes(current, changes, ["put"]).table


def delete_cells(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply only the batch's deletes."""
    return apply_changes(current, changes, ["delete"]).table


def append_cells(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply only the batch's appends."""
    return apply_changes(current, changes, ["append"]).table


def increment_cells(current: DataFrame, changes: DataFrame) -> ChangeResult:
    """Apply only the batch's increments; rejected increments are returned alongside."""
    return apply_changes(current, changes, ["increment"])
