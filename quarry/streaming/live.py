"""Low-latency forms of the windowed feed streams, for dashboards that want each window once.

Here windows close on a watermark: a window's ratio is emitted once, when event time has moved
``lateness`` past its end, and points arriving later than that are dropped. (The exact forms in
``quarry.streaming.pipelines`` count every late row instead, at the cost of never declaring a
window final.) A second query folds the closed windows into the smoothed series, keeping only
the last window and the last smoothed value as state, so a restart resumes the series exactly.
The hashtag charts rank each closed window inside the micro-batch that closes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from quarry.operators import feed
from quarry.operators.feed import DEFAULT_RATIO
from quarry.sources.tables import SCHEMAS
from quarry.streaming.micro_batch import BATCH_COLUMN, file_stream

RATIO_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("n_points", T.LongType()),
        T.StructField("n_inside", T.LongType()),
        T.StructField("ratio", T.DoubleType()),
    ]
)
SMOOTHED_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("smoothed", T.DoubleType()),
    ]
)
STATE_SCHEMA = T.StructType(
    [T.StructField("last_start_us", T.LongType()), T.StructField("smoothed", T.DoubleType())]
)


def closed_window_ratios(
    spark: SparkSession, source: str, work: str, glob: str | None = None,
    max_files: int | None = None, size_seconds: int = 4, lateness: str = "10 minutes",
) -> DataFrame:
    """Stream window ratios to ``<work>/ratios``, each window once when the watermark closes it."""
    stream = file_stream(spark, source, SCHEMAS["feed"], glob, max_files)
    pubs = (
        stream.where(F.col("kind") == "pub")
        .withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["seq"])
    )
    ratios = feed.window_ratio(feed.points(pubs), f"{size_seconds} seconds")
    query = (
        ratios.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{work}/ratios")
        .option("checkpointLocation", f"{work}/ratios_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(RATIO_SCHEMA).parquet(f"{work}/ratios")


def _smoothing_fold(size_us: int, default: float):
    def fold(
        key: tuple, batches: Iterator[pd.DataFrame], state
    ) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        starts = (rows["window_start"].astype("datetime64[us]").astype("int64")).tolist()
        ratios = dict(zip(starts, rows["ratio"].tolist()))
        last, smoothed = (state.get if state.exists else (None, None))
        out_start, out_x, out_s = [], [], []
        for start in sorted(ratios):
            if last is not None and start <= last:
                continue  # closed windows arrive in time order; a repeat changes nothing
            step = start if last is None else last + size_us
            while step <= start:
                x = ratios[start] if step == start else default
                smoothed = x if smoothed is None else (smoothed + x) / 2
                out_start.append(step)
                out_x.append(x)
                out_s.append(smoothed)
                step += size_us
            last = start
        if last is not None:
            state.update((last, smoothed))
        yield pd.DataFrame(
            {
                "window_start": pd.to_datetime(pd.Series(out_start, dtype="int64"), unit="us"),
                "x": pd.Series(out_x, dtype="float64"),
                "smoothed": pd.Series(out_s, dtype="float64"),
            }
        )

    return fold


def smooth_closed_windows(
    spark: SparkSession, work: str, size_seconds: int = 4, default: float = DEFAULT_RATIO
) -> DataFrame:
    """Fold the closed windows in ``<work>/ratios`` into ``<work>/smoothed``.

    The series is one sequence, so it is one state key; the state is two numbers and each
    micro-batch carries only the windows closed since the last one. Windows with no points
    between two closed windows take ``default``.
    """
    ratios = spark.readStream.schema(RATIO_SCHEMA).parquet(f"{work}/ratios")
    smoothed = ratios.withColumn("_series", F.lit(0)).groupBy("_series").applyInPandasWithState(
        _smoothing_fold(size_seconds * 1_000_000, default),
        SMOOTHED_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    query = (
        smoothed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{work}/smoothed")
        .option("checkpointLocation", f"{work}/smoothed_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(SMOOTHED_SCHEMA).parquet(f"{work}/smoothed")


def closed_window_top_hashtags(
    spark: SparkSession, source: str, work: str, glob: str | None = None,
    max_files: int | None = None, size: str = "1 second", slide: str | None = None,
    k: int = 10, lateness: str = "10 minutes",
) -> DataFrame:
    """Top-k hashtags per window, each window emitted once when the watermark closes it.

    Counting runs in append mode, so every closed window arrives whole in one micro-batch and
    is ranked there; each batch's ranks land in their own ``batch_id`` partition, so a replayed
    batch rewrites itself.
    """
    stream = file_stream(spark, source, SCHEMAS["feed"], glob, max_files)
    pubs = (
        stream.where(F.col("kind") == "pub")
        .withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["seq"])
    )
    win = F.window("ts", size, slide) if slide else F.window("ts", size)
    counts = (
        feed.hashtag_occurrences(pubs)
        .groupBy(win.alias("w"), "hashtag")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "hashtag", "n")
    )

    def rank(batch: DataFrame, batch_id: int) -> None:
        feed.rank_window_counts(batch, k).withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(
            f"{work}/top"
        )

    query = (
        counts.writeStream.outputMode("append")
        .foreachBatch(rank)
        .option("checkpointLocation", f"{work}/top_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(
        "window_start timestamp, rank int, hashtag string, n bigint"
    ).parquet(f"{work}/top")
