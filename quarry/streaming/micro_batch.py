"""Exactly-once, lateness-proof streaming aggregates built from per-batch partial results.

Structured Streaming's append mode needs a watermark and drops rows older than it, and the last
windows of a finite replay never close. The pipelines built on these helpers instead let every
micro-batch aggregate its own rows and write that partial result into a folder partitioned by
``batch_id``, replacing only that partition. A replayed batch (after a crash, Spark re-runs the same batch id over the
same offsets) overwrites its own partition, so a restart from the checkpoint never loses or
doubles anything, and a row counts however late it arrives. The current answer is the partials
re-aggregated, which is small: one row per key per batch that touched it. A long-lived stream can
fold old batches into snapshots, so that a read need not scan every batch ever written.

Only cross-batch de-duplication (a redelivered message arriving in a later batch) keeps state,
in Spark's state store, keyed by the message id.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over ``folder`` with an explicit schema.

    ``table`` picks one table in a shared folder, be it a single file or a folder of part files;
    ``max_files_per_trigger`` caps how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(schema)
    if table:
        # A stream refuses the path of a single file, but takes a pattern that matches just it.
        folder = f"{folder}/{table[:-1]}[{table[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket as a stream ``(value string, timestamp timestamp)``.

    The socket source keeps no offsets, so it cannot replay after a restart; it suits
    demonstrations and tests, while file and message-queue sources suit production.
    """
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )


def run_partials(
    stream: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    side_outputs: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    publish: Callable[[int], None] | None = None,
) -> None:
    """Run ``stream`` to the end of its available input, writing ``partial(batch)`` per batch.

    Each batch's result lands in ``<sink>/batch_id=<id>``; ``side_outputs`` (for example a
    quarantine) land the same way under ``<sink>_<name>``. Replays overwrite their own batch.
    ``prepare`` (for example parsing) runs once per batch before the outputs share its result.
    ``publish`` gets the id of each batch once its results are written, to bring a report up to date.
    """
    side_outputs = side_outputs or {}

    def write(batch: DataFrame, batch_id: int) -> None:
        outputs = {sink: partial}
        outputs.update({f"{sink}_{name}": fn for name, fn in side_outputs.items()})
        many = len(outputs) > 1
        if prepare is not None:
            batch = prepare(batch)
        if many:
            batch = batch.persist()
        for folder, fn in outputs.items():
            fn(batch).withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy(BATCH_COLUMN).parquet(folder)
        if many:
            batch.unpersist()
        if publish is not None:
            publish(batch_id)

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


SNAPSHOT_COLUMN = "upto"


def read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # the folder does not exist until something has been written
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def _partition_ids(df: DataFrame, column: str) -> set[int]:
    """Integer values of a partition column, read from the file listing (no Spark job)."""
    ids = set()
    for path in df.inputFiles():
        match = re.search(rf"/{column}=(-?[0-9]+)/", path)
        if match:
            ids.add(int(match.group(1)))
    return ids


def merged_partials(
    spark: SparkSession,
    sink: str,
    schema: str,
    merge: Callable[[DataFrame], DataFrame],
    compact: bool = False,
) -> DataFrame:
    """The partials merged into one row per key (``merge`` keeps the partial schema).

    A call reads the newest snapshot plus the batches after it. With ``compact``, their merge is
    first written as a new snapshot ``<sink>_snapshots/upto=<last batch>``, so that reads need not
    grow with the life of the stream. Writing a snapshot replaces only its own ``upto`` partition,
    so a repeated compaction is harmless, and nothing is deleted.

    A snapshot and the partial result of one batch each hold one row per key, so either of them
    alone is the answer as it was written; only several are merged.
    """
    snaps = read_or_none(spark, f"{sink}_snapshots", f"{schema}, {SNAPSHOT_COLUMN} bigint")
    upto, rows, several = -1, None, False
    if snaps is not None:
        taken = _partition_ids(snaps, SNAPSHOT_COLUMN)
        if taken:
            upto = max(taken)
            rows = snaps.where(F.col(SNAPSHOT_COLUMN) == upto).drop(SNAPSHOT_COLUMN)
    parts = read_or_none(spark, sink, f"{schema}, {BATCH_COLUMN} bigint")
    if parts is not None:
        # Batch ids come from the partition folder names, a file listing on the driver rather
        # than a job over the data.
        batches = {b for b in _partition_ids(parts, BATCH_COLUMN) if b > upto}
        if batches:
            last_batch = max(batches)
            fresh = parts.where(
                (F.col(BATCH_COLUMN) > upto) & (F.col(BATCH_COLUMN) <= last_batch)
            ).drop(BATCH_COLUMN)
            several = rows is not None or len(batches) > 1
            rows = fresh if rows is None else rows.unionByName(fresh)
            if compact:
                merged = merge(rows) if several else rows
                merged.withColumn(SNAPSHOT_COLUMN, F.lit(last_batch)).write.mode(
                    "overwrite"
                ).option("partitionOverwriteMode", "dynamic").partitionBy(
                    SNAPSHOT_COLUMN
                ).parquet(f"{sink}_snapshots")
                return merged_partials(spark, sink, schema, merge)
    if rows is None:
        rows = spark.createDataFrame([], schema)
    return merge(rows) if several else rows
