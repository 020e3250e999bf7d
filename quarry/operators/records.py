"""Typed records to and from wide-column cells, for the store's ``students`` table.

A student row has fixed fields in family ``info`` (``last_name``, ``first_name``, ``age``) and
one cell per graded subject in family ``notes``. Decoding is one aggregation per row key;
encoding is a projection plus an ``explode`` of the grades map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import int32_or_null

REQUIRED = ["last_name", "first_name", "age"]


def student_records(
    current_cells: DataFrame, table: str = "students"
) -> tuple[DataFrame, DataFrame]:
    """Decode students into (records, rejects).

    A record needs the ``info`` cells last_name, first_name and age, with age an integer.
    Grades keep only ``notes`` values that are integers; no notes gives an empty map. Rejects
    list ``student_id`` and the reason.
    """
    cells = current_cells.where(F.col("table_name") == table)
    info = F.col("family") == "info"
    notes = F.col("family") == "notes"
    grade = int32_or_null("value")
    rows = cells.groupBy(F.col("row_key").alias("student_id")).agg(
        *[F.count_if(info & (F.col("qualifier") == q)).alias(f"_has_{q}") for q in REQUIRED],
        *[F.max(F.when(info & (F.col("qualifier") == q), F.col("value"))).alias(q)
          for q in REQUIRED],
        F.map_from_entries(
            F.collect_list(F.when(notes & grade.isNotNull(), F.struct("qualifier", grade)))
        ).alias("grades"),
    )
    age = int32_or_null("age")
    missing = [F.when(F.col(f"_has_{q}") == 0, F.lit(q)) for q in REQUIRED]
    reason = F.when(
        F.size(F.array_compact(F.array(*missing))) > 0,
        F.concat(F.lit("missing "), F.array_join(F.array_compact(F.array(*missing)), ", ")),
    ).when(age.isNull(), F.lit("age is not an integer"))
    tagged = rows.withColumn("reason", reason)
    records = tagged.where(F.col("reason").isNull()).select(
        "student_id", "last_name", "first_name", age.alias("age"),
        F.col("grades").cast("map<string,int>").alias("grades"),
    )
    rejects = tagged.where(F.col("reason").isNotNull()).select("student_id", "reason")
    return records, rejects


def student_cells(records: DataFrame) -> DataFrame:
    """Encode student records as cells: fixed fields in ``info``, grades in ``notes``."""
    info = records.select(
        F.col("student_id").alias("row_key"),
        F.lit("info").alias("family"),
        F.explode(
            F.array(
                F.struct(F.lit("last_name").alias("q"), F.col("last_name").alias("v")),
                F.struct(F.lit("first_name").alias("q"), F.col("first_name").alias("v")),
                F.struct(F.lit("age").alias("q"), F.col("age").cast("string").alias("v")),
            )
        ).alias("_c"),
    ).select("row_key", "family", F.col("_c.q").alias("qualifier"), F.col("_c.v").alias("value"))
    grades = records.select(
        F.col("student_id").alias("row_key"),
        F.lit("notes").alias("family"),
        F.explode("grades").alias("qualifier", "_g"),
    ).select("row_key", "family", "qualifier", F.col("_g").cast("string").alias("value"))
    return info.unionByName(grades)
