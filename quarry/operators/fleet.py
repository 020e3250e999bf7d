"""Fleet tables: vehicles, their mechanics, models and owners.

Vehicles grow with the fleet; models are a fixed catalogue. Counting jobs aggregate vehicles per
join key before joining, so a mechanic or model with many vehicles is pre-aggregated in each
task and the join sees one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.arith import exact_sum

REPAIR_COLUMNS = [
    "vehicle_id", "mileage", "brand", "mechanic_id", "model",
    "last_name", "first_name", "status",
]
OWNER_FIELDS = ["last_name", "first_name", "birth_date", "address"]


def repairs_join(vehicles: DataFrame, mechanics: DataFrame) -> DataFrame:
    """Each vehicle with its assigned mechanic's names and status (inner join)."""
    v = vehicles.where(F.col("mechanic_id").isNotNull()).select(
        "vehicle_id", "mileage", "brand", "mechanic_id", "model"
    )
    m = mechanics.select("mechanic_id", "last_name", "first_name", "status")
    return v.join(m, "mechanic_id", "inner").select(*REPAIR_COLUMNS)


def vehicle_lists(vehicles: DataFrame) -> DataFrame:
    """``mechanic_id, vehicle_ids``: each mechanic's vehicle ids in ascending order."""
    return (
        vehicles.where(F.col("mechanic_id").isNotNull())
        .groupBy("mechanic_id")
        .agg(F.sort_array(F.collect_list("vehicle_id")).alias("vehicle_ids"))
    )


def mechanic_vehicles(
    mechanics: DataFrame, vehicles: DataFrame, name: str = "vehicle_ids"
) -> DataFrame:
    """Every mechanic with the sorted ids of their vehicles, an empty list when none."""
    lists = vehicle_lists(vehicles)
    empty = F.array().cast("array<bigint>")
    return mechanics.join(lists, "mechanic_id", "left").select(
        *mechanics.columns, F.coalesce(F.col("vehicle_ids"), empty).alias(name)
    )


def mechanic_workload(mechanics: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per mechanic: vehicle count, total and average mileage (average null without mileage)."""
    per = vehicles.where(F.col("mechanic_id").isNotNull()).groupBy("mechanic_id").agg(
        F.count(F.lit(1)).alias("_n"),
        exact_sum("mileage").alias("_total"),
        F.count("mileage").alias("_with_mileage"),
    )
    joined = mechanics.select("mechanic_id").join(per, "mechanic_id", "left")
    total = F.coalesce(F.col("_total"), F.lit(0).cast("bigint"))
    return joined.select(
        "mechanic_id",
        F.coalesce(F.col("_n"), F.lit(0).cast("bigint")).alias("n_vehicles"),
        total.alias("total_mileage"),
        F.when(F.col("_with_mileage") > 0, total / F.col("_with_mileage")).alias("avg_mileage"),
    )


def registrations_by_year_brand(vehicles: DataFrame, models: DataFrame) -> DataFrame:
    """First registrations per (first_year, model brand); unknown models drop out."""
    per_model = vehicles.groupBy("first_year", "model_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_model.join(models.select("model_id", "brand"), "model_id", "inner")
    return joined.groupBy("first_year", "brand").agg(F.sum("n").alias("n_registrations"))


def registrations_by_brand(vehicles: DataFrame, models: DataFrame, year: int) -> DataFrame:
    """First registrations of one year per model brand."""
    of_year = vehicles.where(F.col("first_year") == F.lit(year))
    return registrations_by_year_brand(of_year, models).select("brand", "n_registrations")


def top_brands(vehicles: DataFrame, models: DataFrame, year: int, k: int = 3) -> DataFrame:
    """The k brands with most first registrations in ``year`` (count desc, brand asc)."""
    counts = registrations_by_brand(vehicles, models, year).where(F.col("brand").isNotNull())
    order = [F.col("n_registrations").desc(), F.col("brand").asc()]
    # The limit runs as a per-task top-k before anything is gathered; the rank window then
    # only ever sees k rows.
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "brand", "n_registrations",
    )


def vehicle_owner_pairs(vehicles: DataFrame) -> DataFrame:
    """One row per entry of each vehicle's numbered owner map."""
    return vehicles.select(
        "vehicle_id", "reg_number", F.explode("owners").alias("owner_no", "owner_id")
    )


def vehicles_per_owner(vehicles: DataFrame) -> DataFrame:
    """Per owner id in the vehicles' owner maps: vehicles owned, and how many as first owner."""
    pairs = vehicle_owner_pairs(vehicles)
    return pairs.groupBy("owner_id").agg(
        F.count_distinct("vehicle_id").alias("n_vehicles"),
        F.count_if(F.col("owner_no") == 1).alias("n_first_owner"),
    )


def owner_records(current_cells: DataFrame) -> DataFrame:
    """Owner records from the store's current ``owners`` cells of family ``info``."""
    cells = current_cells.where(
        (F.col("table_name") == "owners") & (F.col("family") == "info")
    )
    return cells.groupBy(F.col("row_key").alias("owner_id")).agg(
        *[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in OWNER_FIELDS]
    )


def lookup_owner_records(vehicles: DataFrame, owners: DataFrame) -> DataFrame:
    """Owner records of every owner referenced by a vehicle; unknown owners give no row."""
    keys = vehicles.select(F.explode(F.map_values("owners")).alias("owner_id")).distinct()
    return owners.join(keys, "owner_id", "left_semi")


def vehicle_register(vehicles: DataFrame, models: DataFrame, owners: DataFrame) -> DataFrame:
    """One sheet per vehicle: its catalogue brand and model, and its current owner's record.

    The current owner has the greatest number in the vehicle's owner map. Vehicles without a
    known model or owner keep their row, with nulls there.
    """
    current = F.try_element_at("owners", F.array_max(F.map_keys("owners")))
    sheets = vehicles.select(
        "vehicle_id", "reg_number", "status", "model_id", current.alias("owner_id")
    )
    return (
        sheets.join(models.select("model_id", "brand", "model"), "model_id", "left")
        .join(owners, "owner_id", "left")
        .select(
            "vehicle_id", "reg_number", "status", "brand", "model",
            "owner_id", "last_name", "first_name", "address",
        )
    )


def address_updates(changes: DataFrame) -> DataFrame:
    """Latest address put per owner row key from a change batch."""
    puts = changes.where(
        (F.col("table_name") == "owners")
        & (F.col("op") == "put")
        & (F.col("family") == "info")
        & (F.col("qualifier") == "address")
        & F.col("value").isNotNull()
    )
    return puts.groupBy(F.col("row_key").alias("owner_id")).agg(
        F.max_by("value", "change_seq").alias("_new_address")
    )


def update_owner_address(owners: DataFrame, updates: DataFrame) -> DataFrame:
    """Owners with their address replaced by the winning update; no owner is ever inserted."""
    joined = owners.join(updates, "owner_id", "left")
    return joined.select(
        "owner_id", "last_name", "first_name", "birth_date",
        F.coalesce("_new_address", "address").alias("address"),
    )
