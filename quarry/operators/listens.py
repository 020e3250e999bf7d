"""Listening-log analytics: merged counters, track statistics, charts and stored-table loads.

Plays arrive as typed rows ``user_id, track_id, local_plays, radio_plays, skips`` (see
``quarry.sources.logs.valid_listens``). Aggregations here are hash aggregates with map-side
partial aggregation, so a hot track (the logs hold one with a tenth of all lines) is collapsed
inside each map task before it reaches the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.arith import exact_add, exact_sum, wide
from quarry.functions.text import int64_or_null
from quarry.operators.ordering import ranked, with_position

COUNTERS = ["local_plays", "radio_plays", "skips"]
PAIR = ["user_id", "track_id"]


def merge_listens(plays: DataFrame) -> DataFrame:
    """One row per (user_id, track_id) with the three counters summed (64-bit)."""
    return plays.groupBy(*PAIR).agg(*[exact_sum(c).alias(c) for c in COUNTERS])


def track_stats(merged: DataFrame) -> DataFrame:
    """Per track: ``listeners`` (users whose local + radio plays are above 0), ``any_listeners``
    (every user with a merged row) and ``score`` (sum of local + radio - skips)."""
    heard = wide("local_plays") + wide("radio_plays")
    return merged.groupBy("track_id").agg(
        F.count_if(heard > 0).alias("listeners"),
        F.count(F.lit(1)).alias("any_listeners"),
        exact_sum(heard - wide("skips")).alias("score"),
    )


def hit_parade(stats: DataFrame, any_listener: bool = False) -> DataFrame:
    """Full chart ordered by listeners desc, score desc, track_id asc, with a 1-based rank.

    By default a listener is a user who actually played the track and tracks without one are
    left out. ``any_listener=True`` counts every user with a row and keeps every track.
    """
    if any_listener:
        chart = stats.select("track_id", F.col("any_listeners").alias("listeners"), "score")
    else:
        chart = stats.where(F.col("listeners") > 0).select("track_id", "listeners", "score")
    order = [F.col("listeners").desc(), F.col("score").desc(), F.col("track_id").asc()]
    return ranked(chart, order).select("rank", "track_id", "listeners", "score")


def log_day() -> Column:
    """The date text in the ``d=YYYY-MM-DD`` folder of ``src``, null outside such a folder."""
    day = F.regexp_extract("src", r"(?:^|/)d=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.when(day != "", day)


def daily_chart_moves(plays_with_src: DataFrame, partitions: int | None = None) -> DataFrame:
    """The hit parade of every day, with how each track moved.

    ``day, rank, track_id, listeners, score`` as in a chart of that day's lines alone;
    ``previous_rank`` the day before, null if the track was not charted then; ``best_rank`` and
    ``days_charted`` up to and including the day. Lines from files outside a day folder are left
    out. All charts are ranked in one order over all days, so a day with very many tracks is spread
    over many tasks. Few users play a track twice on a day, so adding up plays hardly makes them
    fewer: with ``partitions``, they are dealt to that many tasks first, which bounds what one holds.
    """
    dated = plays_with_src.withColumn("day", log_day().try_cast("date")).dropna(subset="day")
    # A track on a day is what the statistics are about, so the pair stands in for the track.
    by_day = dated.select("user_id", F.struct("day", "track_id").alias("track_id"), *COUNTERS)
    if partitions:
        by_day = by_day.repartition(partitions, *PAIR)
    stats = track_stats(merge_listens(by_day)).where(F.col("listeners") > 0)
    charts = with_position(
        stats.select("track_id.*", "listeners", "score"),
        ["day", F.desc("listeners"), F.desc("score"), "track_id"],
    )
    first = charts.groupBy("day").agg(F.min("pos").alias("first"))
    so_far = Window.partitionBy("track_id").orderBy("day")
    yesterday = F.lag("day").over(so_far) == F.date_sub("day", 1)
    return (
        charts.join(F.broadcast(first), "day")  # one row per calendar day
        .withColumn("rank", (F.col("pos") - F.col("first") + 1).cast("int"))
        .select(
            "day", "rank", "track_id", "listeners", "score",
            F.when(yesterday, F.lag("rank").over(so_far)).alias("previous_rank"),
            F.min("rank").over(so_far).alias("best_rank"),
            F.row_number().over(so_far).alias("days_charted"),
        )
    )


def listener_retention(plays_with_src: DataFrame) -> DataFrame:
    """Users per day of first listening and number of days until they listened again.

    A user listens on a day when a line of that day has plays; skips alone do not count, nor do
    lines from files outside a day folder. Each task reduces a user to the set of their days, so
    a busy user is at most one entry per calendar day.
    """
    heard = plays_with_src.where(wide("local_plays") + wide("radio_plays") > 0)
    dated = heard.select("user_id", log_day().try_cast("date").alias("day")).dropna(subset="day")
    days = dated.groupBy("user_id").agg(F.collect_set("day").alias("days"))
    first = F.array_min("days").alias("first_day")
    return (
        days.select(first, F.explode("days").alias("day"))
        .groupBy("first_day", F.datediff("day", "first_day").alias("days_later"))
        .agg(F.count(F.lit(1)).alias("listeners"))
    )


def listening_by_day(plays_with_src: DataFrame) -> DataFrame:
    """Per log day (the ``d=YYYY-MM-DD`` folder of the source file): valid lines, plays, skips
    and distinct users. Lines from files outside a day folder fall under a null day."""
    dated = plays_with_src.withColumn("day", log_day())
    # Users are first reduced to one row per (day, user), so the distinct count is a plain
    # count after a partially aggregated shuffle.
    per_user = dated.groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        exact_sum(wide("local_plays") + wide("radio_plays")).alias("_plays"),
        exact_sum("skips").alias("_skips"),
    )
    return per_user.groupBy("day").agg(
        exact_sum("_lines").alias("n_lines"),
        exact_sum("_plays").alias("plays"),
        exact_sum("_skips").alias("skips"),
        F.count(F.lit(1)).alias("users"),
    )


def user_listening_totals(plays: DataFrame) -> DataFrame:
    """Per user: plays (local + radio), skips and the number of distinct tracks.

    Pairs are merged first, so the distinct-track count is a plain count over merged pairs and
    needs no second distinct aggregation.
    """
    return (
        merge_listens(plays)
        .groupBy("user_id")
        .agg(
            exact_sum(wide("local_plays") + wide("radio_plays")).alias("plays"),
            exact_sum("skips").alias("skips"),
            F.count(F.lit(1)).alias("tracks"),
        )
    )


def approx_track_listeners(plays: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per track from a mergeable HLL sketch.

    The sketch keeps exact coupon lists while a track has few users and switches to HLL
    registers (relative standard error about 1.04 / sqrt(2^k)) as they grow, so memory per
    track stays small and partial sketches merge across tasks. Ids get a letter in front, since
    sketches pass over empty text and an empty user id counts.
    """
    return plays.groupBy("track_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_config_k)).alias("users")
    )


def stored_listens(current_cells: DataFrame) -> DataFrame:
    """The stored listens table from the store's current cells.

    Rows of table ``listens``, family ``stats``; user and track come from the ``userid`` and
    ``trackid`` cells (rows lacking either are dropped) and the counters from
    ``locallistening``, ``radiolistening`` and ``skip`` (null when missing or not an integer).
    Returns ``row_key, user_id, track_id`` and the counters, one row per stored row key.
    """
    cells = current_cells.where(
        (F.col("table_name") == "listens") & (F.col("family") == "stats")
    )

    def cell(q: str):
        return F.max(F.when(F.col("qualifier") == q, F.col("value")))

    rows = cells.groupBy("row_key").agg(
        cell("userid").alias("user_id"),
        cell("trackid").alias("track_id"),
        cell("locallistening").alias("_local"),
        cell("radiolistening").alias("_radio"),
        cell("skip").alias("_skip"),
    )
    return rows.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull()).select(
        "row_key", *PAIR,
        int64_or_null("_local").alias("local_plays"),
        int64_or_null("_radio").alias("radio_plays"),
        int64_or_null("_skip").alias("skips"),
    )


def _stored_by_pair(stored: DataFrame) -> DataFrame:
    """One stored row per (user_id, track_id): the one with the greatest row_key."""
    return stored.groupBy(*PAIR).agg(F.max_by(F.struct(*COUNTERS), "row_key").alias("_s"))


def _stored_joined_to_load(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    # The load is usually the output of merge_listens, already hash partitioned on the pair;
    # the full outer join on the pair then shuffles only the stored side.
    marked = loaded.select(*PAIR, *[F.col(c).alias(f"_l_{c}") for c in COUNTERS],
                           F.lit(True).alias("_loaded"))
    return _stored_by_pair(stored).join(marked, PAIR, "full_outer")


def load_listens_replace(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Stored pairs overwritten by loaded sums; loading the same sums twice changes nothing.

    Among stored rows of one pair the greatest row_key wins.
    """
    joined = _stored_joined_to_load(stored, loaded)
    has_load = F.col("_loaded").isNotNull()
    return joined.select(
        *PAIR,
        *[F.when(has_load, F.col(f"_l_{c}")).otherwise(F.col(f"_s.{c}")).alias(c)
          for c in COUNTERS],
    )


def load_listens_accumulate(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Stored counters plus loaded sums; loading the same sums twice adds them twice.

    A missing stored row, a null stored counter or a missing load counts as 0 when both sides
    are present; a pair on one side only keeps that side's values (stored nulls included).
    """
    joined = _stored_joined_to_load(stored, loaded)
    has_load = F.col("_loaded").isNotNull()
    zero = F.lit(0).cast("bigint")
    return joined.select(
        *PAIR,
        *[
            F.when(
                has_load,
                exact_add(F.coalesce(F.col(f"_s.{c}"), zero), F.coalesce(F.col(f"_l_{c}"), zero)),
            )
            .otherwise(F.col(f"_s.{c}"))
            .alias(c)
            for c in COUNTERS
        ],
    )


def listen_key_collisions(pairs: DataFrame) -> DataFrame:
    """Glued keys ``user_id || track_id`` shared by two or more distinct pairs.

    ``pairs`` holds ``user_id, track_id`` rows, possibly repeated.
    """
    distinct_pairs = pairs.select(*PAIR).distinct()
    return (
        distinct_pairs.groupBy(F.concat("user_id", "track_id").alias("row_key"))
        .agg(F.count(F.lit(1)).alias("n_pairs"))
        .where(F.col("n_pairs") >= 2)
    )
