"""Live reports that give each window once, as soon as the time allowed for late messages is over.

A window closes at its end plus a delay, by the clock of arrival. Whether a message still counts
depends on its own two times alone, and a window is reported when the stream has arrived at its close,
so any split of the same messages into batches gives the same report. Counts of open windows and the
clock are kept in files per batch: a replayed batch overwrites itself, and a restart goes on where the
stream stopped.

Every function takes any streaming DataFrame with ``ts``, ``arrived_at`` and ``line``, whose rows
arrive in the order of ``arrived_at``. With ``ended``, no more input will follow: once the input at
hand is read, the windows still open close as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.arith import exact_sum
from quarry.operators import feed
from quarry.streaming.micro_batch import BATCH_COLUMN, read_or_none

SECOND = 1_000_000
#: Later than any arrival, in microseconds.
END = 2**62


def _write(df: DataFrame, folder: str, batch_id: int) -> None:
    df.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(BATCH_COLUMN).parquet(folder)


def _read(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    schema = f"{columns}, {BATCH_COLUMN} bigint"
    found = read_or_none(spark, folder, schema)
    return spark.createDataFrame([], schema) if found is None else found


def window_start(size: int) -> Column:
    """Start of the epoch-aligned window of ``ts``, in microseconds."""
    at = F.unix_micros("ts")
    return at - F.pmod(at, F.lit(size))


def _follow(
    stream: DataFrame,
    work: str,
    counted: Callable[[DataFrame], DataFrame],
    columns: str,
    report: Callable[[DataFrame, int], DataFrame],
    size: int,
    delay: int,
    ended: bool,
) -> None:
    """Count each batch, then write ``report(counts, batch id)`` of the windows it closes.

    ``counted`` turns messages into rows with ``start``, the window's start, and ``columns``.
    """
    spark = stream.sparkSession
    counts, clock = f"{work}/counts", f"{work}/clock"

    def close(batch_id: int, now: int) -> None:
        ticks = _read(spark, clock, "at bigint").where(F.col(BATCH_COLUMN) < batch_id)
        before = ticks.agg(F.max("at")).first()[0]
        now = now if before is None else max(now, before)
        closes = F.col("start") + (size + delay)
        due = _read(spark, counts, f"start bigint, {columns}").where(closes <= now)
        if before is not None:
            due = due.where(closes > before)
        _write(report(due.drop(BATCH_COLUMN), batch_id), f"{work}/report", batch_id)
        _write(spark.createDataFrame([(now,)], "at bigint"), clock, batch_id)

    def take(batch: DataFrame, batch_id: int) -> None:
        in_time = F.unix_micros("arrived_at") < window_start(size) + (size + delay)
        _write(counted(batch.where(in_time)), counts, batch_id)
        now = batch.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        if now is not None:
            close(batch_id, now)

    query = (
        stream.writeStream.foreachBatch(take)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if ended:
        last = _read(spark, clock, "at bigint").where(F.col("at") < END).agg(F.max(BATCH_COLUMN))
        batch_id = last.first()[0]
        if batch_id is not None:
            close(batch_id + 1, END)


def top_hashtags(
    stream: DataFrame, work: str, delay_seconds: int = 600, k: int = 10, ended: bool = False
) -> DataFrame:
    """The ``k`` most frequent hashtags of every closed one-second window, ranked from 1.

    Equally frequent ones rank by their text. Windows without hashtags give no rows.
    """

    def counted(batch: DataFrame) -> DataFrame:
        tags = feed.hashtag_fields(F.col("line"))
        found = batch.select(window_start(SECOND).alias("start"), F.explode(tags).alias("hashtag"))
        found = found.where(F.col("hashtag").startswith("#"))
        return found.groupBy("start", "hashtag").agg(F.count("*").alias("n"))

    def report(due: DataFrame, batch_id: int) -> DataFrame:
        totals = due.groupBy("start", "hashtag").agg(exact_sum("n").alias("n"))
        at = F.timestamp_micros("start").alias("window_start")
        return feed.rank_window_counts(totals.select(at, "hashtag", "n"), k)

    columns = "hashtag string, n bigint"
    _follow(stream, work, counted, columns, report, SECOND, delay_seconds * SECOND, ended)
    chart = "window_start timestamp, rank int, hashtag string, n bigint"
    return _read(stream.sparkSession, f"{work}/report", chart).drop(BATCH_COLUMN)


def smoothed_ratio(
    stream: DataFrame,
    work: str,
    delay_seconds: int = 600,
    size_seconds: int = 4,
    ended: bool = False,
) -> DataFrame:
    """``window_start``, ``x`` and ``smoothed`` of every closed window of the point messages.

    ``x`` is four times the share of points inside the unit circle, or 3 in a window without points
    that lies between others. ``smoothed`` is halfway between the one before and ``x``; the last
    window and its value are kept for the next batch.
    """
    spark, size = stream.sparkSession, size_seconds * SECOND
    state, last = f"{work}/state", "window_start timestamp, ratio double"

    def counted(batch: DataFrame) -> DataFrame:
        points = feed.points(batch)
        inside = F.col("x") * F.col("x") + F.col("y") * F.col("y") <= 1
        return points.groupBy(window_start(size).alias("start")).agg(
            F.count("*").alias("points"), F.count_if(inside).alias("inside")
        )

    def report(due: DataFrame, batch_id: int) -> DataFrame:
        sums = due.groupBy("start").agg(F.sum("points").alias("n"), F.sum("inside").alias("inside"))
        at = F.timestamp_micros("start").alias("window_start")
        ratios = sums.select(at, (F.lit(4.0) * F.col("inside") / F.col("n")).alias("ratio"))
        known = _read(spark, state, last).where(F.col(BATCH_COLUMN) < batch_id)
        known = known.orderBy(F.desc("window_start")).drop(BATCH_COLUMN).limit(1).collect()
        # The series goes on from the last smoothed value, as if that were its first window.
        series = feed.smoothed_ratio(
            ratios.unionByName(spark.createDataFrame(known, last)), size_seconds
        )
        if known:
            series = series.where(F.col("window_start") > F.lit(known[0]["window_start"]))
        newest = series.orderBy(F.desc("window_start")).limit(1)
        _write(newest.select("window_start", F.col("smoothed").alias("ratio")), state, batch_id)
        return series

    columns = "points bigint, inside bigint"
    _follow(stream, work, counted, columns, report, size, delay_seconds * SECOND, ended)
    shown = "window_start timestamp, x double, smoothed double"
    return _read(spark, f"{work}/report", shown).drop(BATCH_COLUMN)
