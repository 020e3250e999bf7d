"""Pub/sub feed analytics: hashtags, topic state, deliveries and the point-ratio windows.

The feed holds ``seq, ts, topic, kind, client, line``; a redelivered message repeats its row
with the same ``seq``, so every job first keeps one row per ``seq``. These are the batch forms;
``quarry.streaming`` runs the same transformations on a stream.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import finite_double_or_null, keep_rows, split_fields

# Windows smoothed together in one sorted run; powers of two up to half of it fit a double.
SMOOTHING_RUN = 1000
DEFAULT_RATIO = 3.0


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per ``seq``; redelivered copies are identical rows and collapse."""
    return feed.distinct()


def publications(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct ``pub`` messages, optionally with only ``columns`` (``seq`` is always kept).

    Copies of a message are identical rows, so projecting before de-duplication gives the same
    messages while the shuffle on ``seq`` carries only the columns a job reads.
    """
    pubs = feed.where(F.col("kind") == "pub")
    if columns is not None:
        pubs = pubs.select("seq", *[c for c in columns if c != "seq"])
    return distinct_messages(pubs)


def hashtag_fields(line: Column) -> Column:
    """Fields of a post split at every single space (empty fields included)."""
    return F.split(line, " ", -1)


def extract_hashtags(pubs: DataFrame) -> DataFrame:
    """``seq, pos, hashtag``: every field starting with ``#`` at its 0-based field position."""
    return (
        pubs.where(F.col("line").isNotNull())
        .select("seq", F.posexplode(hashtag_fields(F.col("line"))).alias("pos", "hashtag"))
        .where(F.col("hashtag").startswith("#"))
        .select("seq", F.col("pos").cast("int").alias("pos"), "hashtag")
    )


def hashtag_occurrences(pubs: DataFrame) -> DataFrame:
    """``ts, hashtag`` for every tag occurrence, for windowed counts."""
    return (
        pubs.where(F.col("line").isNotNull())
        .select("ts", F.explode(hashtag_fields(F.col("line"))).alias("hashtag"))
        .where(F.col("hashtag").startswith("#"))
    )


def hashtag_totals(tags: DataFrame) -> DataFrame:
    """Occurrences per exact hashtag text."""
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))


def approx_top_hashtags(tags: DataFrame, share: float = 0.01) -> DataFrame:
    """Hashtags holding at least ``share`` of all occurrences, with estimated counts.

    One pass: a mergeable frequent-items sketch (``approx_top_k``) per task, plus the exact total.
    Every tag at or above ``share`` is tracked by the sketch; its estimate is never below the true
    count. With ``n`` counters it overshoots by at most about ``3.5 / n`` of the total, so their
    number follows ``share`` and keeps the error under a tenth of it. Fewer than ``2 / share`` tags
    can reach the threshold, so asking the sketch for that many loses none. Spark's limit of a
    million counters allows shares down to 0.00007.
    """
    counters = 1 << math.ceil(math.log2(35 / share))
    k = int(2 / share) + 1
    summary = tags.agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k(hashtag, {k}, {counters})").alias("_top"),
    )
    return (
        summary.select("_total", F.explode("_top").alias("_t"))
        .select(F.col("_t.item").alias("hashtag"), F.col("_t.count").alias("n"), "_total")
        .where(F.col("n") >= F.col("_total") * F.lit(share))
        .select("hashtag", "n")
    )


def letter_count(pubs: DataFrame) -> DataFrame:
    """Per topic: code points other than the space in its messages (null lines add 0)."""
    letters = F.length(F.replace(F.col("line"), F.lit(" "), F.lit("")))
    return pubs.groupBy("topic").agg(
        F.coalesce(F.sum(letters), F.lit(0)).cast("bigint").alias("letters")
    )


def topic_latest(pubs: DataFrame) -> DataFrame:
    """Per topic, the message with the greatest ``ts`` (ties: greatest ``seq``)."""
    latest = F.max_by(F.struct("seq", "ts", "line"), F.struct("ts", "seq"))
    return pubs.groupBy("topic").agg(latest.alias("_m")).select(
        "topic", F.col("_m.seq").alias("seq"), F.col("_m.ts").alias("ts"),
        F.col("_m.line").alias("message"),
    )


def subscriptions(feed: DataFrame) -> DataFrame:
    """``subscriber, topic, subscribed_at``: each client's earliest subscription per topic."""
    return (
        feed.where(F.col("kind") == "sub")
        .groupBy(F.col("client").alias("subscriber"), "topic")
        .agg(F.min("ts").alias("subscribed_at"))
    )


def topic_delivery(subs: DataFrame, pubs: DataFrame) -> DataFrame:
    """Every message published on a subscribed topic strictly after the subscription."""
    msgs = pubs.select("topic", "seq", "ts", F.col("line").alias("message"))
    cond = [subs["topic"] == msgs["topic"], msgs["ts"] > subs["subscribed_at"]]
    return subs.join(msgs, cond, "inner").select(
        "subscriber", subs["topic"], "seq", "ts", "message"
    )


def points(pubs: DataFrame, topic: str = "points") -> DataFrame:
    """``ts, x, y`` from ``x y`` lines of a topic; lines without two finite numbers are skipped."""
    f = split_fields("line")
    parsed = pubs.where(F.col("topic") == topic).select(
        "ts",
        finite_double_or_null(F.try_element_at(f, F.lit(1))).alias("x"),
        finite_double_or_null(F.try_element_at(f, F.lit(2))).alias("y"),
    )
    flagged = parsed.withColumn("_ok", F.col("x").isNotNull() & F.col("y").isNotNull())
    return keep_rows(flagged, "_ok")


def window_ratio(pts: DataFrame, size: str = "4 seconds", scale: float = 4.0) -> DataFrame:
    """Per epoch-aligned window: points, points inside the unit circle, and scaled share."""
    inside = F.col("x") * F.col("x") + F.col("y") * F.col("y") <= 1
    return (
        pts.groupBy(F.window("ts", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("n_points"), F.count_if(inside).alias("n_inside"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n_points", "n_inside",
            (F.lit(scale) * F.col("n_inside") / F.col("n_points")).alias("ratio"),
        )
    )


def smoothed_ratio(
    ratios: DataFrame, size_seconds: int = 4, default: float = DEFAULT_RATIO
) -> DataFrame:
    """``s_first = x_first``, ``s_n = (s_{n-1} + x_n) / 2`` over every window from the first to
    the last observed one, with ``x = default`` for windows that have no ratio.

    Windows are dealt into runs of ``SMOOTHING_RUN``. Within a run, ``s_n - default`` is a running
    sum of ``(x_k - default) * 2^k``, scaled back by ``2^-(n+1)``; the value at the end of the run
    before is then carried in. What two runs before add to it is below the smallest double.
    """
    size_us = size_seconds * 1_000_000
    obs = ratios.select(
        (F.unix_micros("window_start") / F.lit(size_us)).cast("bigint").alias("k"), "ratio"
    )
    bounds = obs.agg(F.min("k").alias("lo"), F.max("k").alias("hi")).first()
    spark = ratios.sparkSession
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame(
            [], "window_start timestamp, x double, smoothed double"
        )
    # The span of window numbers is generated in parallel, not as one exploded row.
    span = spark.range(bounds["lo"], bounds["hi"] + 1).withColumnRenamed("id", "k")
    at = F.pmod("k", F.lit(SMOOTHING_RUN))
    scale = F.pow(F.lit(2.0), at - SMOOTHING_RUN // 2)
    # The first value counts whole, each later one half.
    weight = F.when(F.col("k") == bounds["lo"], 1.0).otherwise(0.5)
    run = Window.partitionBy("run").orderBy("k")
    runs = (
        span.join(obs, "k", "left")
        .select("k", F.coalesce("ratio", F.lit(default)).alias("x"))
        .withColumn("run", ((F.col("k") - at) / SMOOTHING_RUN).cast("bigint"))
        .withColumn("own", F.sum((F.col("x") - default) * weight * scale).over(run) / scale)
    )
    ends = runs.where(at == SMOOTHING_RUN - 1)
    before = ends.select((F.col("run") + 1).alias("run"), F.col("own").alias("carried"))
    carried = F.coalesce("carried", F.lit(0.0)) * F.pow(F.lit(0.5), at + 1)
    return runs.join(before, "run", "left").select(
        F.timestamp_micros(F.col("k") * F.lit(size_us)).alias("window_start"),
        "x",
        (F.lit(default) + F.col("own") + carried).alias("smoothed"),
    )


def top_hashtags_per_window(
    tags: DataFrame, size: str = "1 second", slide: str | None = None, k: int = 10
) -> DataFrame:
    """Per window: the k most frequent tags (count desc, tag asc) ranked from 1."""
    win = F.window("ts", size, slide) if slide else F.window("ts", size)
    counts = tags.groupBy(win.alias("w"), "hashtag").agg(F.count(F.lit(1)).alias("n"))
    return rank_window_counts(
        counts.select(F.col("w.start").alias("window_start"), "hashtag", "n"), k
    )


def rank_window_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """Rank ``window_start, hashtag, n`` rows within each window and keep ranks 1..k."""
    w = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("hashtag").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("window_start", F.col("rank").cast("int").alias("rank"), "hashtag", "n")
    )
