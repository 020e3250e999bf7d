"""Give repaired lines of the listening log back to the table of valid plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage, run_folder
from quarry.sources.logs import LISTEN_COLUMNS, QUARANTINE_COLUMNS, parse_listen_lines


def single_spaces(line: Column) -> Column:
    """``line`` with one space for each run of spaces, tabs and carriage returns, none at its ends."""
    return F.trim(F.regexp_replace(line, r"[ \t\r]+", " "))


def recover_listens(spark: SparkSession, quarantine: str, valid: str) -> DataFrame:
    """Move the lines of table ``quarantine`` that only had wrong separators to table ``valid``.

    Returns one row per quarantined line: ``line_no``, ``recovered`` and the play's fields, null
    where the line stays in quarantine.

    A run can be repeated after a failure at any point. Plays are added first, without those whose
    ``line_no`` is in ``valid`` already; only then does ``quarantine`` change over, in one step, to
    a new folder with the lines that are left. The folder it had before is not touched.
    """
    # The stored line travels beside its file name while the repaired one is parsed.
    stored = F.struct("src", "line").alias("src")
    lines = spark.table(quarantine).select(
        "line_no", stored, single_spaces(F.col("line")).alias("line")
    )
    parsed = cut_lineage(parse_listen_lines(lines))

    plays = parsed.where("is_valid").select(*LISTEN_COLUMNS)
    known = spark.table(valid).select("line_no")
    plays.join(known, "line_no", "left_anti").select(*LISTEN_COLUMNS).write.insertInto(valid)

    folder = run_folder(spark, "quarantine")
    left = parsed.where("not is_valid").select("line_no", "src.src", "src.line")
    left.select(*QUARANTINE_COLUMNS).write.parquet(folder)
    spark.sql(f"ALTER TABLE {quarantine} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(quarantine)

    fields = [F.when(F.col("is_valid"), F.col(c)).alias(c) for c in LISTEN_COLUMNS[1:]]
    return parsed.select("line_no", F.col("is_valid").alias("recovered"), *fields)
