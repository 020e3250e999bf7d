"""Share vehicles among mechanics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import with_position


def rebalance_mechanics(vehicles: DataFrame, mechanics: DataFrame) -> DataFrame:
    """Give every mechanic the same number of vehicles, give or take one, with the fewest moves.

    Returns ``vehicle_id, old_mechanic_id, mechanic_id, moved``. Mechanics with most vehicles get
    the places left over by the division; each keeps those of their vehicles with the smallest ids.
    The others, and vehicles without a known mechanic, fill the free places in order of their ids.

    Vehicles and free places are numbered across partitions and joined by number, so neither a
    mechanic with very many vehicles nor the order over all vehicles ends up in one task.
    """
    n_mechanics = mechanics.count()
    if not n_mechanics:
        raise ValueError("there are no mechanics to share the vehicles among")
    share, extra = divmod(vehicles.count(), n_mechanics)

    numbered = with_position(
        vehicles.select("vehicle_id", "mechanic_id"), ["mechanic_id", "vehicle_id"], "at"
    )
    loads = numbered.groupBy("mechanic_id").agg(
        F.count(F.lit(1)).alias("load"), F.min("at").alias("first")
    )
    by_load = mechanics.select("mechanic_id").join(loads, "mechanic_id", "left").fillna(0, ["load"])
    quotas = with_position(by_load, [F.desc("load"), "mechanic_id"], "order").withColumn(
        "quota", F.lit(share) + (F.col("order") < extra).cast("long")
    )

    stays = F.coalesce(F.col("at") - F.col("first") < F.col("quota"), F.lit(False))
    placed = numbered.join(
        quotas.select("mechanic_id", "first", "quota"), "mechanic_id", "left"
    ).select("vehicle_id", F.col("mechanic_id").alias("old_mechanic_id"), stays.alias("stays"))

    free = quotas.where("load < quota").select(
        "mechanic_id", F.explode(F.sequence(F.col("load") + 1, "quota")).alias("place")
    )
    free = with_position(free, ["mechanic_id", "place"], "number").select("mechanic_id", "number")
    movers = with_position(placed.where("not stays"), ["vehicle_id"], "number")
    columns = ["vehicle_id", "old_mechanic_id", "mechanic_id", "moved"]
    moved = movers.join(free, "number").withColumn("moved", F.lit(True)).select(*columns)
    kept = placed.where("stays").select(
        "vehicle_id", "old_mechanic_id", F.col("old_mechanic_id").alias("mechanic_id"),
        F.lit(False).alias("moved"),
    )
    return kept.unionByName(moved)
