"""Vehicle sightings streamed into a table from which journeys are read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sightings(events: DataFrame) -> DataFrame:
    """``vehicle_id, seen_at, place`` of the events that name all three.

    ``seen_at`` counts microseconds since 1970-01-01 00:00 UTC. Works on tables and on streams.
    """
    return events.select(
        F.col("user_id").alias("vehicle_id"),
        F.unix_micros("ts").alias("seen_at"),
        F.col("event_type").alias("place"),
    ).where("vehicle_id is not null and seen_at is not null and place is not null")


def trace_vehicles(events: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append the sightings of a stream of events to ``table`` until its input ends; return it.

    The sink's log adds every batch once, also when a run starts again from ``checkpoint``. Rows
    are kept as they arrive, in any order and with repeats, so the stream holds no state.
    """
    query = (
        sightings(events)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .toTable(table)
    )
    query.awaitTermination()
    return events.sparkSession.table(table)
