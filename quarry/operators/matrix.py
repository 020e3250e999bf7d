"""Exact integer matrices as DataFrames.

A matrix is stored in row form ``(i bigint, values array<bigint>)``, one row per matrix row;
several named matrices share one table with a ``matrix`` column. Row-local work (scaling, sums,
formatting, order checks) runs as higher-order array functions inside codegen with no shuffle.
A transpose goes through cell form ``(i, j, v)`` and back and a product through square tiles,
so no step ever gathers a whole matrix in one task; only a single output row, whose
size is fixed by the result itself, is assembled from its cells.

All arithmetic is exact 64-bit: an overflow fails the job instead of wrapping, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.arith import exact_add, exact_multiply, narrow
from quarry.functions.text import INT_PATTERN, strip_trailing_spaces
from quarry.operators.ordering import with_position
from quarry.session import cut_lineage

ROW_COLUMNS = ["i", "values"]

#: Rows and columns of a tile; its cells take half a megabyte.
TILE = 256
#: Up to so many cells (32 MB) the right side of a product is sent to all executors.
BROADCAST_CELLS = 4_000_000
CELL_TYPE = pa.decimal128(38, 0)


def parse_matrix_lines(
    lines: DataFrame, partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse ``matrix, row_no, line`` text rows into (matrices, malformed report).

    Cells are split at every single space after trailing spaces are removed, and each must be
    a base-10 integer that fits 64 bits. A matrix is well formed when every line parses and all
    lines have the same number of cells; otherwise none of its rows are returned and it is
    listed in the report with the reason. With ``partitions``, the rows are range partitioned
    by (matrix, i) into that many partitions, so each partition holds consecutive rows.
    """
    fields = F.split(strip_trailing_spaces("line"), " ", -1)
    parsed = lines.select(
        "matrix",
        F.col("row_no").alias("i"),
        F.transform(
            fields, lambda x: F.when(x.rlike(INT_PATTERN), x.try_cast("bigint"))
        ).alias("values"),
    ).withColumn("_ok", F.forall("values", lambda x: x.isNotNull()))
    health = parsed.groupBy("matrix").agg(
        F.count_if(~F.col("_ok")).alias("bad_lines"),
        F.min(F.size("values")).alias("min_cells"),
        F.max(F.size("values")).alias("max_cells"),
    )
    reason = F.when(F.col("bad_lines") > 0, F.lit("unparsable line")).when(
        F.col("min_cells") != F.col("max_cells"), F.lit("ragged rows")
    )
    health = health.withColumn("reason", reason)
    good = health.where(F.col("reason").isNull()).select("matrix")
    matrices = parsed.join(good, "matrix", "left_semi").select("matrix", *ROW_COLUMNS)
    if partitions:
        matrices = matrices.repartitionByRange(partitions, "matrix", "i")
    report = health.where(F.col("reason").isNotNull()).select(
        "matrix", "reason", "bad_lines", "min_cells", "max_cells"
    )
    return matrices, report


def pick(matrices: DataFrame, name: str) -> DataFrame:
    """One matrix in row form."""
    return matrices.where(F.col("matrix") == name).select(*ROW_COLUMNS)


def matrix_shape(matrices: DataFrame) -> DataFrame:
    """``matrix, n_rows, n_cols`` of every matrix."""
    return matrices.groupBy("matrix").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(F.size("values")).cast("int").alias("n_cols")
    )


def to_cells(m: DataFrame) -> DataFrame:
    """Row form to cell form ``(i, j, v)`` with 0-based ``j``; a narrow, shuffle-free step."""
    return m.select("i", F.posexplode("values").alias("j", "v"))


def from_cells(cells: DataFrame) -> DataFrame:
    """Cell form back to row form, cells ordered by ``j`` within each row."""
    return cells.groupBy("i").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("j", "v"))), lambda c: c["v"]).alias(
            "values"
        )
    )


def matrix_get(m: DataFrame, positions: DataFrame) -> DataFrame:
    """Cells at ``positions`` ``(i, j)``; a position outside the matrix fails the job."""
    joined = positions.join(m, "i", "left")
    inside = F.col("values").isNotNull() & (F.col("j") >= 0) & (F.col("j") < F.size("values"))
    return joined.select(
        "i", "j",
        F.when(inside, F.element_at("values", F.col("j") + 1))
        .otherwise(F.raise_error(F.lit("matrix position out of range")))
        .cast("bigint")
        .alias("v"),
    )


def diagonal_positions(m: DataFrame) -> DataFrame:
    """For each row i, the position ``(i, i mod n_cols)``."""
    return m.select("i", (F.col("i") % F.size("values")).cast("int").alias("j"))


def matrix_equals(matrices: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``left, right, equal`` for each pair: same row indices and identical rows.

    A missing (or malformed, hence absent) matrix is never equal to anything.
    """
    results = None
    for left, right in pairs:
        a = pick(matrices, left).select("i", F.col("values").alias("a"))
        b = pick(matrices, right).select("i", F.col("values").alias("b"))
        same = F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") == F.col("b"))
        verdict = a.join(b, "i", "full_outer").agg(
            ((F.count(F.lit(1)) > 0) & (F.count_if(~F.coalesce(same, F.lit(False))) == 0)).alias(
                "equal"
            )
        )
        row = verdict.select(F.lit(left).alias("left"), F.lit(right).alias("right"), "equal")
        results = row if results is None else results.unionByName(row)
    return results


def matrix_add(a: DataFrame, b: DataFrame) -> DataFrame:
    """Element-wise sum; differing row indices or row lengths fail the job."""
    joined = a.select("i", F.col("values").alias("a")).join(
        b.select("i", F.col("values").alias("b")), "i", "full_outer"
    )
    fits = F.col("a").isNotNull() & F.col("b").isNotNull() & (F.size("a") == F.size("b"))
    return joined.select(
        "i",
        F.when(fits, F.zip_with("a", "b", exact_add))
        .otherwise(F.raise_error(F.lit("matrices differ in shape")))
        .cast("array<bigint>")
        .alias("values"),
    )


def matrix_transpose(m: DataFrame) -> DataFrame:
    """Rows become columns: row j holds column j's cells in ascending order of row index."""
    cells = to_cells(m)
    return cells.groupBy(F.col("j").cast("bigint").alias("i")).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("i", "v"))), lambda c: c["v"]
        ).alias("values")
    )


def row_positions(m: DataFrame) -> DataFrame:
    """Replace row indices by 0-based positions in ascending index order."""
    return with_position(m, ["i"], "_p").select(F.col("_p").alias("i"), "values")


def _fitting(total: Column) -> Column:
    """A decimal total as a 64-bit integer; an error if it does not fit, or had over 38 digits."""
    return F.coalesce(narrow(total), F.raise_error(F.lit("64-bit overflow in sum")).cast("bigint"))


def _exact_product(a: np.ndarray, b: np.ndarray) -> pa.Array:
    """All cells of ``a · b``, row by row, as exact decimals.

    Doubles hold whole numbers up to 2**53 exactly and multiply fastest; larger products take
    64-bit integers, and only those that could overflow take Python's unbounded ones.
    """
    largest = [max(int(m.max()), -int(m.min())) for m in (a, b)]
    bound = largest[0] * largest[1] * a.shape[1]
    if bound < 2**53:
        cells = (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    elif bound < 2**63:
        cells = a @ b
    else:
        cells = a.astype(object) @ b.astype(object)
        return pa.array([Decimal(x) for x in cells.ravel()], CELL_TYPE)
    return pa.array(cells.ravel()).cast(CELL_TYPE)


def _row_tiles(a: DataFrame) -> DataFrame:
    """Up to ``TILE`` rows of one partition, cut every ``TILE`` columns: ``(t, rows, x)``.

    Rows stay where they are: any of them may share a tile, since each keeps its own index.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                part = batch.slice(start, TILE)
                rows = part.column(0)
                cells = part.column(1).flatten().to_numpy(zero_copy_only=False)
                cells = cells.reshape(len(rows), -1)
                for t in range(0, cells.shape[1], TILE):
                    tile = pa.array(cells[:, t : t + TILE].ravel())
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([t // TILE], pa.int64()),
                            pa.ListArray.from_arrays([0, len(rows)], rows),
                            pa.ListArray.from_arrays([0, len(tile)], tile),
                        ],
                        names=["t", "rows", "x"],
                    )

    return a.select(*ROW_COLUMNS).mapInArrow(cut, "t bigint, rows array<bigint>, x array<bigint>")


def _column_tiles(b: DataFrame) -> DataFrame:
    """Rows at positions 0, 1, ... as tiles of ``TILE`` rows and columns: ``(t, j, y)``."""
    starts = F.sequence(F.lit(0), F.size("values") - 1, F.lit(TILE))
    pieces = b.select("i", "values", F.explode(starts).alias("start")).select(
        F.floor(F.col("i") / TILE).alias("t"),
        F.col("start").alias("j"),
        F.struct("i", F.slice("values", F.col("start") + 1, TILE).alias("y")).alias("piece"),
    )
    return pieces.groupBy("t", "j").agg(
        F.flatten(
            F.transform(F.sort_array(F.collect_list("piece")), lambda p: p["y"])
        ).alias("y")
    )


def matrix_multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """Exact product ``a · b``; rows of ``b`` are taken in ascending index order.

    Both matrices are cut into tiles, and NumPy multiplies each pair of tiles that meet, so rows
    of DataFrames carry whole tiles and never single terms. Where ``b`` is one tile, the rows of
    ``a`` are never shuffled; otherwise the tiles' parts of a cell are added up in a shuffle. ``b``
    is broadcast up to ``BROADCAST_CELLS`` cells and joined by a shuffle beyond.

    Totals must fit 64 bits; what they are summed from need not, up to 38 digits. A mismatch of
    inner dimensions fails the job.
    """
    b_rows = row_positions(b)
    k, m = b_rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("values")), F.lit(0))).first()
    a_checked = a.select(
        "i",
        F.when(F.size("values") == k, F.col("values"))
        .otherwise(F.raise_error(F.lit("inner dimensions differ")))
        .cast("array<bigint>")
        .alias("values"),
    )
    left, right = _row_tiles(a_checked), _column_tiles(b_rows)
    if k * m <= BROADCAST_CELLS:
        pairs = left.join(F.broadcast(right), "t")
    else:
        # Few blocks of rows would leave most tasks idle, so each is dealt to several tasks.
        tasks = int(a.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        copies = -(-tasks // -(-k // TILE))
        dealt = F.pmod(F.xxhash64(F.get("rows", F.lit(0))), F.lit(copies)).cast("int")
        copied = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        pairs = left.withColumn("copy", dealt).join(
            right.withColumn("copy", copied), ["t", "copy"]
        )

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x, j, y in zip(*batch.columns, strict=True):
                rows = rows.values
                tile = x.values.to_numpy().reshape(len(rows), -1)
                cells = _exact_product(tile, y.values.to_numpy().reshape(tile.shape[1], -1))
                ends = np.arange(len(rows) + 1, dtype=np.int32) * (len(cells) // len(rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows,
                        pa.array([j.as_py()] * len(rows), pa.int32()),
                        pa.ListArray.from_arrays(ends, cells),
                    ],
                    names=["i", "start", "part"],
                )

    parts = pairs.select("rows", "x", "j", "y").mapInArrow(
        multiply, "i bigint, start int, part array<decimal(38,0)>"
    )
    if k <= TILE and m <= TILE:
        return parts.select("i", F.transform("part", _fitting).alias("values"))
    cells = parts.select("i", "start", F.posexplode("part").alias("at", "v"))
    totals = cells.groupBy("i", (F.col("start") + F.col("at")).alias("j")).agg(
        _fitting(F.sum("v")).alias("v")
    )
    return from_cells(totals)


def matrix_power(b: DataFrame, p: int) -> DataFrame:
    """``b`` multiplied by itself ``p`` times in total (``p = 1`` gives ``b``); b must be square.

    Binary exponentiation; each intermediate product is checkpointed so the plan stays short.
    """
    if p < 1:
        raise ValueError("power must be at least 1")
    base = row_positions(b)
    n = base.agg(F.count(F.lit(1))).scalar()
    base = base.select(
        "i",
        F.when(F.size("values") == n, F.col("values"))
        .otherwise(F.raise_error(F.lit("matrix is not square")))
        .cast("array<bigint>")
        .alias("values"),
    )
    base = cut_lineage(base)
    result = None
    while p > 0:
        if p & 1:
            result = base if result is None else cut_lineage(matrix_multiply(result, base))
        p >>= 1
        if p:
            base = cut_lineage(matrix_multiply(base, base))
    return result


def scale_vectors(m: DataFrame, c: int) -> DataFrame:
    """Every row times the integer ``c``."""
    return m.select(
        "i",
        F.transform("values", lambda x: exact_multiply(x, F.lit(c).cast("bigint"))).alias("values"),
    )


def outer_products(a: DataFrame, b: DataFrame) -> DataFrame:
    """For each index in both: the n x m nested list ``a[i][x] * b[i][y]``."""
    joined = a.select("i", F.col("values").alias("a")).join(
        b.select("i", F.col("values").alias("b")), "i"
    )
    return joined.select(
        "i",
        F.transform("a", lambda x: F.transform("b", lambda y: exact_multiply(x, y))).alias(
            "values"
        ),
    )


def matrix_to_text(m: DataFrame) -> DataFrame:
    """``i, text`` with ``text`` = ``(c1 c2 ...)``."""
    return m.select(
        "i",
        F.concat(
            F.lit("("),
            F.array_join(F.transform("values", lambda x: x.cast("string")), " "),
            F.lit(")"),
        ).alias("text"),
    )


def write_matrix_text(m: DataFrame, folder: str) -> None:
    """Write the text lines ordered by row index; part files follow the same order."""
    matrix_to_text(m).orderBy("i").select(F.col("text").alias("value")).write.mode(
        "errorifexists"
    ).text(folder)


def row_is_sorted(matrices: DataFrame) -> DataFrame:
    """Per row: ascending (``left <= right`` throughout) and strictly descending."""
    v = F.col("values")
    n = F.size(v)

    def check(cmp):
        pairs = F.zip_with(F.slice(v, 1, n - 1), F.slice(v, 2, n - 1), cmp)
        return F.when(n < 2, F.lit(True)).otherwise(F.forall(pairs, lambda ok: ok))

    return matrices.select(
        "matrix", "i",
        check(lambda x, y: x <= y).alias("ascending"),
        check(lambda x, y: x > y).alias("descending"),
    )
