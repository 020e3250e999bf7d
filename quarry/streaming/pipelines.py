"""Streaming forms of the feed and log jobs.

Each pipeline reads a folder of Parquet files as a stream, runs to the end of the available
input (``availableNow``) and can be started again at any time from the same ``work`` folder: the
checkpoint remembers which files were read, and per-batch partial results make replays
harmless (see ``quarry.streaming.micro_batch``). Each returns the current result as a batch
DataFrame over what it has written. ``compact=True`` first folds the partial results written so far
into one snapshot, which keeps later reads of a long-lived stream short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.arith import exact_sum, narrow, wide_sum
from quarry.functions.text import keep_rows
from quarry.operators import feed, listens
from quarry.sources import logs
from quarry.sources.tables import SCHEMAS
from quarry.streaming.micro_batch import (
    BATCH_COLUMN,
    file_stream,
    merged_partials,
    read_or_none,
    run_partials,
)


def _feed_stream(spark, source, glob, max_files):
    return file_stream(spark, source, SCHEMAS["feed"], glob, max_files)


def ingest_feed(
    spark: SparkSession, source: str, work: str, glob: str | None = None,
    max_files: int | None = None, restarts: int = 0, table: str | None = None,
) -> DataFrame:
    """Stream the feed into a Parquet table, keeping one row per ``seq``.

    De-duplication keeps the seen ``seq`` values in the state store, so a redelivered copy is
    dropped however late it comes; the file sink's commit log makes each batch land once. With
    ``table`` the sink is that catalog table, otherwise files under ``work``.
    """
    for _ in range(1 + restarts):
        stream = _feed_stream(spark, source, glob, max_files).dropDuplicates(["seq"])
        writer = (
            stream.writeStream.format("parquet")
            .option("checkpointLocation", f"{work}/checkpoint")
            .trigger(availableNow=True)
        )
        query = writer.toTable(table) if table else writer.start(f"{work}/table")
        query.awaitTermination()
    if table:
        return spark.table(table)
    return spark.read.schema(SCHEMAS["feed"]).parquet(f"{work}/table")


def _pubs_stream(spark, source, glob, max_files, columns):
    # Copies of a message are identical, so only the columns a job reads travel to the
    # de-duplication shuffle.
    stream = _feed_stream(spark, source, glob, max_files).where(F.col("kind") == "pub")
    return stream.select("seq", *columns).dropDuplicates(["seq"])


def window_ratio(
    spark: SparkSession, source: str, work: str, glob: str | None = None,
    max_files: int | None = None, size_seconds: int = 4, restarts: int = 0,
    compact: bool = False,
) -> DataFrame:
    """Per-window point counts and ratio, counting every point however late it arrives."""
    size = f"{size_seconds} seconds"

    def partial(batch: DataFrame) -> DataFrame:
        return feed.window_ratio(feed.points(batch), size).select(
            "window_start", "window_end", "n_points", "n_inside"
        )

    stream = _pubs_stream(spark, source, glob, max_files, ["ts", "topic", "line"])
    for _ in range(1 + restarts):
        run_partials(stream, partial, f"{work}/partials", f"{work}/checkpoint")

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "window_end").agg(
            exact_sum("n_points").alias("n_points"), exact_sum("n_inside").alias("n_inside")
        )

    counts = merged_partials(
        spark, f"{work}/partials",
        "window_start timestamp, window_end timestamp, n_points bigint, n_inside bigint",
        merge, compact,
    )
    return counts.withColumn("ratio", F.lit(4.0) * F.col("n_inside") / F.col("n_points"))


def smoothed_ratio(
    spark: SparkSession, source: str, work: str, glob: str | None = None,
    max_files: int | None = None, size_seconds: int = 4, restarts: int = 0,
    compact: bool = False,
) -> DataFrame:
    """The smoothed ratio over the windows the stream has produced so far."""
    ratios = window_ratio(
        spark, source, work, glob, max_files, size_seconds, restarts, compact
    )
    return feed.smoothed_ratio(ratios, size_seconds)


def top_hashtags(
    spark: SparkSession, source: str, work: str, glob: str | None = None,
    max_files: int | None = None, size: str = "1 second", slide: str | None = None, k: int = 10,
    restarts: int = 0,
    compact: bool = False,
) -> DataFrame:
    """Top-k hashtags per window (tumbling, or sliding with ``slide``) from the post stream.

    The ranked chart is stored under ``<work>/chart``, each window once. Late posts correct it: after
    every batch the hours with windows that changed are ranked anew from the stored counts, and
    replace their own partition. The stored chart is returned.
    """
    win = F.window("ts", size, slide) if slide else F.window("ts", size)
    partials, chart = f"{work}/partials", f"{work}/chart"
    hour = F.expr("unix_seconds(window_start) div 3600")

    def partial(batch: DataFrame) -> DataFrame:
        tags = feed.hashtag_occurrences(batch)
        return tags.groupBy(win.alias("w"), "hashtag").agg(F.count(F.lit(1)).alias("n")).select(
            F.col("w.start").alias("window_start"), "hashtag", "n"
        )

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "hashtag").agg(exact_sum("n").alias("n"))

    def counts(compact: bool = False) -> DataFrame:
        columns = "window_start timestamp, hashtag string, n bigint"
        return merged_partials(spark, partials, columns, merge, compact)

    def publish(batch_id: int) -> None:
        written = read_or_none(
            spark, f"{partials}/{BATCH_COLUMN}={batch_id}", "window_start timestamp"
        )
        if written is None:
            return
        changed = [r["hour"] for r in written.select(hour.alias("hour")).distinct().collect()]
        ranked = feed.rank_window_counts(counts().where(hour.isin(changed)), k)
        ranked.withColumn("hour", hour).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("hour").parquet(chart)

    for _ in range(1 + restarts):
        run_partials(_pubs_stream(spark, source, glob, max_files, ["ts", "line"]), partial,
                     partials, f"{work}/checkpoint", publish=publish)
    if compact:
        counts(compact)
    columns = "window_start timestamp, rank int, hashtag string, n bigint"
    stored = read_or_none(spark, chart, f"{columns}, hour bigint")
    return spark.createDataFrame([], columns) if stored is None else stored.drop("hour")


def hashtag_totals(
    spark: SparkSession, source: str, work: str, glob: str | None = None,
    max_files: int | None = None, restarts: int = 0,
    compact: bool = False,
) -> DataFrame:
    """Running count of every hashtag over the whole stream."""

    def partial(batch: DataFrame) -> DataFrame:
        return feed.hashtag_totals(feed.hashtag_occurrences(batch))

    for _ in range(1 + restarts):
        run_partials(_pubs_stream(spark, source, glob, max_files, ["ts", "line"]), partial,
                     f"{work}/partials", f"{work}/checkpoint")
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hashtag").agg(exact_sum("n").alias("n"))

    return merged_partials(
        spark, f"{work}/partials", "hashtag string, n bigint", merge, compact
    )


def _add_up_plays(plays: DataFrame) -> DataFrame:
    return plays.groupBy(*listens.PAIR).agg(*(wide_sum(c).alias(c) for c in listens.COUNTERS))


def count_plays(
    spark: SparkSession, source: str, work: str, glob: str | None = None,
    max_files: int | None = None, restarts: int = 0,
) -> None:
    """Take in the listening-log lines that have arrived, for a later ``hit_parade`` to rank.

    Each batch writes its per-(user, track) counter sums; invalid lines go to a quarantine. Only
    totals have to fit 64 bits, so how lines are dealt to batches does not matter.
    """
    stream = file_stream(spark, source, SCHEMAS["listen_log"], glob, max_files)

    def partial(parsed: DataFrame) -> DataFrame:
        return _add_up_plays(keep_rows(parsed, "is_valid").select(*logs.LISTEN_COLUMNS))

    for _ in range(1 + restarts):
        run_partials(stream, partial, f"{work}/partials", f"{work}/checkpoint",
                     {"quarantine": logs.quarantined}, prepare=logs.parse_listen_lines)


def hit_parade(
    spark: SparkSession, source: str, work: str, glob: str | None = None,
    max_files: int | None = None, restarts: int = 0,
    compact: bool = False,
) -> DataFrame:
    """The hit parade over every listening-log line the stream has delivered.

    Ranking reads all counts kept so far; ``count_plays`` takes lines in without it.
    """
    count_plays(spark, source, work, glob, max_files, restarts)
    merged = merged_partials(
        spark, f"{work}/partials",
        "user_id string, track_id string, local_plays decimal(38,0), radio_plays decimal(38,0), "
        "skips decimal(38,0)",
        _add_up_plays, compact,
    ).withColumns({c: narrow(F.col(c)) for c in listens.COUNTERS})
    return listens.hit_parade(listens.track_stats(merged))


def revenue_by_category(
    spark: SparkSession, source: str, work: str, glob: str | None = None,
    max_files: int | None = None, restarts: int = 0,
    compact: bool = False,
) -> DataFrame:
    """Per-category revenue over every shop-log line delivered; bad lines are quarantined."""
    stream = file_stream(spark, source, SCHEMAS["shop_log"], glob, max_files)

    def partial(parsed: DataFrame) -> DataFrame:
        valid = keep_rows(parsed, "is_valid").select(*logs.SHOP_COLUMNS)
        return valid.groupBy("category").agg(wide_sum("price").alias("revenue"))

    for _ in range(1 + restarts):
        run_partials(stream, partial, f"{work}/partials", f"{work}/checkpoint",
                     {"quarantine": logs.quarantined}, prepare=logs.parse_shop_lines)
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("category").agg(wide_sum("revenue").alias("revenue"))

    return merged_partials(
        spark, f"{work}/partials", "category string, revenue decimal(38,0)", merge, compact
    ).withColumn("revenue", narrow(F.col("revenue")))


def topic_latest(
    spark: SparkSession, source: str, work: str, glob: str | None = None,
    max_files: int | None = None, restarts: int = 0,
    compact: bool = False,
) -> DataFrame:
    """Current message per topic; each batch keeps its own latest, the greatest (ts, seq) wins."""

    def partial(batch: DataFrame) -> DataFrame:
        return feed.topic_latest(batch)

    for _ in range(1 + restarts):
        run_partials(_pubs_stream(spark, source, glob, max_files, ["ts", "topic", "line"]),
                     partial, f"{work}/partials", f"{work}/checkpoint")
    def merge(rows: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct("seq", "ts", "message"), F.struct("ts", "seq"))
        return rows.groupBy("topic").agg(latest.alias("_m")).select(
            "topic", "_m.seq", "_m.ts", "_m.message"
        )

    return merged_partials(
        spark, f"{work}/partials", "topic string, seq bigint, ts timestamp, message string",
        merge, compact,
    )


def topic_delivery(
    spark: SparkSession, source: str, work: str, glob: str | None = None,
    max_files: int | None = None, restarts: int = 0,
) -> DataFrame:
    """Deliveries over everything the feed stream has ingested so far.

    A subscription can arrive after messages it should receive, so deliveries are joined from
    the de-duplicated ingested feed rather than per batch.
    """
    ingested = ingest_feed(spark, source, work, glob, max_files, restarts)
    return feed.topic_delivery(feed.subscriptions(ingested), feed.publications(ingested))
