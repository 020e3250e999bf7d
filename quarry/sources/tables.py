"""Explicit schemas of the shop's raw tables and a reader that applies them.

Reading with a declared schema skips footer-based inference and fixes the types every job relies
on; Catalyst still prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "listen_log": _schema(("line_no", L), ("src", S), ("line", S)),
    "shop_log": _schema(("line_no", L), ("src", S), ("line", S)),
    "sale_records": _schema(
        ("sale_id", S), ("client_id", S), ("product_id", S), ("store_id", S),
        ("sale_date", S), ("label", S),
    ),
    "product_dim": _schema(("product_id", S), ("category_id", S), ("name", S), ("price", D)),
    "category_dim": _schema(("category_id", S), ("label", S)),
    "vehicle_models": _schema(("model_id", S), ("brand", S), ("model", S), ("release_year", I)),
    "mechanics": _schema(("mechanic_id", L), ("last_name", S), ("first_name", S), ("status", S)),
    "vehicles": _schema(
        ("vehicle_id", L), ("reg_number", S), ("brand", S), ("model", S), ("model_id", S),
        ("first_year", I), ("mileage", L), ("mechanic_id", L),
        ("owners", T.MapType(I, S)), ("status", S),
    ),
    "cell_versions": _schema(
        ("table_name", S), ("row_key", S), ("family", S), ("qualifier", S), ("value", S),
        ("version", L),
    ),
    "cell_changes": _schema(
        ("change_seq", L), ("table_name", S), ("row_key", S), ("op", S), ("family", S),
        ("qualifier", S), ("value", S),
    ),
    "cell_batches": _schema(
        ("batch_no", I), ("change_seq", L), ("table_name", S), ("row_key", S), ("op", S),
        ("family", S), ("qualifier", S), ("value", S),
    ),
    "feed": _schema(
        ("seq", L), ("ts", T.TimestampType()), ("topic", S), ("kind", S), ("client", S),
        ("line", S),
    ),
    "live_feed": _schema(
        ("seq", L), ("arrived_at", T.TimestampType()), ("ts", T.TimestampType()), ("topic", S),
        ("client", S), ("line", S),
    ),
    "events": _schema(
        ("event_id", L), ("ts", T.TimestampType()), ("user_id", L), ("event_type", S),
        ("value", D), ("props", S),
    ),
    "matrix_lines": _schema(("line_id", L), ("matrix", S), ("row_no", L), ("line", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
