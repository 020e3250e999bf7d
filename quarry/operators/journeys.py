"""Journeys of vehicles, made of the places where they were seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def vehicle_journeys(sightings: DataFrame) -> DataFrame:
    """Every vehicle's stops in order of time, from ``vehicle_id, seen_at, place``.

    Sightings in a row in one place are one stop: ``vehicle_id, stop_no, place, first_seen,
    last_seen, n_sightings``, numbered from 1. Equal sightings count once; those at one time are
    ordered by place.

    Spark's range partitions cut the ordered sightings into pieces of similar size, so a vehicle
    that is seen very often has its history split over many tasks. Stops are found within each
    piece; then one row per vehicle and piece tells how many stops came before it and whether its
    first stop continues the last one of the piece before.
    """
    order = ["vehicle_id", "seen_at", "place"]
    ordered = cut_lineage(sightings.select(*order).distinct().orderBy(*order))
    pieces = ordered.withColumn("piece", F.spark_partition_id())

    within = Window.partitionBy("vehicle_id", "piece").orderBy("seen_at", "place")
    moved = F.coalesce(F.col("place") != F.lag("place").over(within), F.lit(True))
    stops = (
        pieces.withColumn("moved", moved.cast("long"))
        .withColumn("stop", F.sum("moved").over(within))
        .groupBy("vehicle_id", "piece", "stop", "place")
        .agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.count(F.lit(1)).alias("n_sightings"),
        )
    )

    by_piece = Window.partitionBy("vehicle_id").orderBy("piece")
    continues = F.coalesce(F.col("first_place") == F.lag("last_place").over(by_piece), F.lit(False))
    earlier = by_piece.rowsBetween(Window.unboundedPreceding, -1)
    before = (
        stops.groupBy("vehicle_id", "piece")
        .agg(
            F.max("stop").alias("n_stops"),
            F.min_by("place", "stop").alias("first_place"),
            F.max_by("place", "stop").alias("last_place"),
        )
        .withColumn("continued", continues.cast("long"))
        .withColumn("n_new", F.col("n_stops") - F.col("continued"))
        .select(
            "vehicle_id",
            "piece",
            (F.coalesce(F.sum("n_new").over(earlier), F.lit(0)) - F.col("continued")).alias("before"),
        )
    )
    return (
        stops.join(before, ["vehicle_id", "piece"])
        .groupBy("vehicle_id", (F.col("before") + F.col("stop")).alias("stop_no"), "place")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_sightings").alias("n_sightings"),
        )
    )
