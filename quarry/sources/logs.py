"""Parsers for the space-separated listening and shop logs.

A log table holds ``line_no``, ``src`` (the file the line came from) and ``line``. Parsing adds
typed columns and a validity flag in one projection, so a single scan feeds both the valid table
and the quarantine. Every listening and shop job uses these rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import field, int64_or_null, keep_rows, split_fields

LISTEN_COLUMNS = ["line_no", "user_id", "track_id", "local_plays", "radio_plays", "skips"]
SHOP_COLUMNS = ["line_no", "date", "year", "store", "price", "product", "category"]
QUARANTINE_COLUMNS = ["line_no", "src", "line"]


def parse_listen_lines(log: DataFrame) -> DataFrame:
    """Add the typed play columns and ``is_valid`` to a listening log.

    A line is ``user track local_plays radio_plays skips``: trailing spaces are dropped, the rest
    is split at every single space, fields after the fifth are ignored, and the three counters
    must be base-10 integers that fit 64 bits. Null lines are invalid.
    """
    f = split_fields("line")
    parsed = log.select(
        "line_no", "src", "line", f.alias("_f")
    )
    local, radio, skips = (int64_or_null(field(F.col("_f"), i)) for i in (3, 4, 5))
    valid = (
        F.col("line").isNotNull()
        & (F.size("_f") >= 5)
        & local.isNotNull()
        & radio.isNotNull()
        & skips.isNotNull()
    )
    return parsed.select(
        "line_no", "src", "line",
        field(F.col("_f"), 1).alias("user_id"),
        field(F.col("_f"), 2).alias("track_id"),
        local.alias("local_plays"),
        radio.alias("radio_plays"),
        skips.alias("skips"),
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
    )


def valid_listens(log: DataFrame, columns: list[str] = LISTEN_COLUMNS) -> DataFrame:
    """``columns`` of the valid listening-log lines as typed plays, repeats kept."""
    return keep_rows(parse_listen_lines(log).select(*columns, "is_valid"), "is_valid")


def shop_validity(fields: Column, price: Column) -> Column:
    date_parts = F.split(field(fields, 1), "_", -1)
    return (
        (F.size(fields) >= 5)
        & (F.size(date_parts) >= 3)
        & price.isNotNull()
    )


def parse_shop_lines(log: DataFrame) -> DataFrame:
    """Add the typed sale columns and ``is_valid`` to a shop log.

    A line is ``D_M_YYYY store price product category``: trailing spaces are dropped, the rest is
    split at every single space, the date must have at least three ``_`` parts (the third is the
    year, kept as text), and the price must be a base-10 integer that fits 64 bits.
    """
    f = split_fields("line")
    parsed = log.select(
        "line_no", "src", "line", f.alias("_f")
    )
    fields = F.col("_f")
    price = int64_or_null(field(fields, 3))
    date = field(fields, 1)
    valid = F.col("line").isNotNull() & shop_validity(fields, price)
    return parsed.select(
        "line_no", "src", "line",
        date.alias("date"),
        F.try_element_at(F.split(date, "_", -1), F.lit(3)).alias("year"),
        field(fields, 2).alias("store"),
        price.alias("price"),
        field(fields, 4).alias("product"),
        field(fields, 5).alias("category"),
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
    )


def valid_sales(log: DataFrame, columns: list[str] = SHOP_COLUMNS) -> DataFrame:
    """``columns`` of the valid shop-log lines as typed sales, repeated lines kept."""
    return keep_rows(parse_shop_lines(log).select(*columns, "is_valid"), "is_valid")


def quality_by_file(parsed: DataFrame, log: str) -> DataFrame:
    """Per source file of a parsed log: lines, valid lines and quarantined lines."""
    return parsed.groupBy("src").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_valid")).alias("n_valid"),
        F.count_if(~F.col("is_valid")).alias("n_quarantined"),
    ).select(F.lit(log).alias("log"), "src", "n_lines", "n_valid", "n_quarantined")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid lines of a parsed log, with their raw text."""
    return keep_rows(parsed, "is_valid", keep=False).select(*QUARANTINE_COLUMNS)


def ingest_log(
    parsed: DataFrame, folder: str, columns: list[str], namespace: str | None = None,
    name: str = "log",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write a parsed log once, split by validity; return (valid, quarantine, counts).

    One scan and one write: rows are stored partitioned by ``status`` (``valid`` or
    ``quarantined``), and each side is then a partition folder, so reading one never touches
    the other's files. With ``namespace``, both sides are also registered as catalog tables
    ``<name>_valid`` and ``<name>_quarantine``. ``counts`` has one row per status.
    """
    spark = parsed.sparkSession
    typed = [c for c in columns if c not in QUARANTINE_COLUMNS]
    ok = F.col("is_valid")
    # Valid rows drop their raw text and invalid rows their typed fields; nulls cost next to
    # nothing in Parquet, so each side stores only what it is read for.
    parsed.select(
        "line_no",
        "src",
        F.when(~ok, F.col("line")).alias("line"),
        *[F.when(ok, F.col(c)).alias(c) for c in typed],
        F.when(ok, F.lit("valid")).otherwise(F.lit("quarantined")).alias("status"),
    ).write.partitionBy("status").mode("errorifexists").parquet(folder)
    # Columns are stated, not inferred: a log can be without valid lines, bad lines, or any.
    def ddl(names: list[str]) -> str:
        return ", ".join(f"`{c}` {parsed.schema[c].dataType.simpleString()}" for c in names)

    every = ["line_no", "src", "line", *typed]
    stored = spark.read.schema(f"{ddl(every)}, status string").parquet(folder)
    valid = stored.where(F.col("status") == "valid").select(*columns)
    bad = stored.where(F.col("status") == "quarantined").select(*QUARANTINE_COLUMNS)
    if namespace is not None:
        for side, name_, own in (
            ("valid", "valid", columns), ("quarantined", "quarantine", QUARANTINE_COLUMNS)
        ):
            spark.sql(
                f"CREATE TABLE `{namespace}`.`{name}_{name_}` ({ddl(own)}) USING parquet "
                f"LOCATION '{folder}/status={side}'"
            )
    counts = stored.groupBy("status").agg(F.count(F.lit(1)).alias("n_lines"))
    return valid, bad, counts
