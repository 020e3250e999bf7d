"""References between stored tables, which nothing checks when rows are written."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broken_links(links: Mapping[str, tuple[DataFrame, Column | str, DataFrame]]) -> DataFrame:
    """Ids that a table refers to but that its target lacks: ``link, missing_id, n_references``.

    Each link names the table that refers, the id in its rows, and the target with the same ids in
    its first column. Null ids refer to nothing. References are counted before they are compared,
    so an id that many rows hold travels once per task.
    """
    every = None
    for name, (table, ref, target) in links.items():
        counts = (
            table.select((F.col(ref) if isinstance(ref, str) else ref).alias("id"))
            .where("id is not null")
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_references"))
        )
        known = target.select(F.col(target.columns[0]).alias("id"))
        missing = counts.join(known, "id", "left_anti").select(
            F.lit(name).alias("link"), F.col("id").cast("string").alias("missing_id"), "n_references"
        )
        every = missing if every is None else every.unionByName(missing)
    return every
