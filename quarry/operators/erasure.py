"""Erase owners from everything that is stored about them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.fleet import vehicle_owner_pairs


class Erased(NamedTuple):
    """What is left of the store and the vehicles, and a receipt per owner."""

    versions: DataFrame
    vehicles: DataFrame
    receipts: DataFrame


def erasure_requests(changes: DataFrame) -> DataFrame:
    """``owner_id`` of the owners whose whole row a change batch deletes, each once."""
    whole_row = "table_name = 'owners' and op = 'delete' and family is null and qualifier is null"
    return changes.where(whole_row).select(F.col("row_key").alias("owner_id")).distinct()


def forget_owners(versions: DataFrame, vehicles: DataFrame, owners: DataFrame) -> Erased:
    """Remove ``owners`` from every version of the store and from the vehicles' owner maps.

    An owner's number in a map stays, with null in place of the id. ``receipts`` tells for each
    owner how many distinct versions of cells went (``n_versions``) and how many vehicles named
    them (``n_vehicles``); both are 0 for an owner that no table knows.
    """
    keys = owners.select(F.lit("owners").alias("table_name"), F.col("owner_id").alias("row_key"))
    rows = ["table_name", "row_key"]
    removed = versions.join(keys, rows, "left_semi").distinct()

    held = vehicle_owner_pairs(vehicles).join(owners, "owner_id", "left_semi")
    held = held.select("vehicle_id", "owner_id").distinct()
    gone = held.groupBy("vehicle_id").agg(F.collect_list("owner_id").alias("_gone"))
    without = F.transform_values(
        "owners", lambda _, owner: F.when(~F.array_contains("_gone", owner), owner)
    )
    left = vehicles.join(gone, "vehicle_id", "left").withColumn(
        "owners", F.when(F.col("_gone").isNull(), F.col("owners")).otherwise(without)
    )

    def counts(found: DataFrame, key: str, name: str) -> DataFrame:
        return found.groupBy(F.col(key).alias("owner_id")).agg(F.count(F.lit(1)).alias(name))

    receipts = (
        owners.join(counts(removed, "row_key", "n_versions"), "owner_id", "left")
        .join(counts(held, "owner_id", "n_vehicles"), "owner_id", "left")
        .fillna(0, ["n_versions", "n_vehicles"])
    )
    return Erased(versions.join(keys, rows, "left_anti"), left.select(*vehicles.columns), receipts)
