"""Reading the versioned wide-column store.

The store is a table of cells ``(table_name, row_key, family, qualifier, value, version)``, with
older versions of a cell kept as extra rows. The current view keeps, per cell, the value of its
greatest version. It is computed by ``max_by`` (a sort aggregate for text) with map-side partial
aggregation, so a cell with many versions, or a hot row, is collapsed before the shuffle rather
than sorted as one window group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["table_name", "row_key", "family", "qualifier"]
CELL_COLUMNS = [*CELL_KEY, "value"]


def latest_cells(versions: DataFrame, as_of: int | None = None) -> DataFrame:
    """One row per cell with the value and version of its newest row.

    Exact repeated rows collapse naturally (one cell never has two different rows at one
    version). With ``as_of``, only versions ``<= as_of`` are considered, so the store is read as
    it stood then; the filter is pushed into the scan.
    """
    if as_of is not None:
        versions = versions.where(F.col("version") <= F.lit(as_of))
    newest = F.max_by(F.struct("version", "value"), "version")
    return (
        versions.groupBy(*CELL_KEY)
        .agg(newest.alias("_v"))
        .select(*CELL_KEY, F.col("_v.value").alias("value"), F.col("_v.version").alias("version"))
    )


def current_table(versions: DataFrame, table: str | None = None) -> DataFrame:
    """The current cells (no version column), optionally of one logical table."""
    if table is not None:
        versions = versions.where(F.col("table_name") == table)
    return latest_cells(versions).select(*CELL_COLUMNS)


def scan_wide_table(
    current: DataFrame,
    table: str,
    columns: Sequence[tuple[str, str]],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of one logical table restricted to chosen ``(family, qualifier)`` columns.

    Returns ``row_key`` plus one column per chosen cell (named by ``names``, else by qualifier),
    null where the row lacks that cell. Rows holding none of the chosen cells are skipped.
    """
    names = list(names) if names is not None else [q for _, q in columns]
    chosen = F.lit(False)
    for fam, qual in columns:
        chosen = chosen | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    picked = current.where((F.col("table_name") == table) & chosen)
    return picked.groupBy("row_key").agg(
        *[
            F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value")))
            .alias(name)
            for (fam, qual), name in zip(columns, names)
        ]
    )
