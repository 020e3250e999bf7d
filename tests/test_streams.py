"""Each stream equals its batch form when its input arrives as several files in two waves,
with a restart from the checkpoint between the waves."""

from __future__ import annotations

import uuid

import pytest

from quarry.operators import feed, listens, sales
from quarry.sources import logs
from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming import pipelines
from tests.compare import as_multiset, diff


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _waves(spark, root, table, scratch):
    """Land the table's rows as files in two waves; yield after each wave lands."""
    base = f"{scratch}/streams-{uuid.uuid4().hex[:8]}"
    landing = f"{base}/landing"
    rows = read_table(spark, root, table)
    for part in rows.randomSplit([1.0, 1.0], seed=3):
        part.repartition(2).write.mode("append").parquet(landing)
        yield landing, f"{base}/work"


def _run_waves(spark, root, table, scratch, run, **kw):
    result = None
    for landing, work in _waves(spark, root, table, scratch):
        result = run(spark, landing, work, max_files=1, **kw)
    return result


def _same(got, want):
    g, w = got.collect(), want.collect()
    assert as_multiset(g) == as_multiset(w), diff(g, w)


def test_window_ratio_stream(spark, root, scratch):
    got = _run_waves(spark, root, "feed", scratch, pipelines.window_ratio)
    want = feed.window_ratio(feed.points(feed.publications(read_table(spark, root, "feed"))))
    _same(got.select(*want.columns), want)


def test_smoothed_ratio_stream(spark, root, scratch):
    got = _run_waves(spark, root, "feed", scratch, pipelines.smoothed_ratio)
    ratios = feed.window_ratio(feed.points(feed.publications(read_table(spark, root, "feed"))))
    _same(got, feed.smoothed_ratio(ratios))


def test_sliding_top_hashtags_stream(spark, root, scratch):
    got = _run_waves(spark, root, "feed", scratch, pipelines.top_hashtags,
                     size="20 seconds", slide="3 seconds")
    tags = feed.hashtag_occurrences(feed.publications(read_table(spark, root, "feed")))
    _same(got, feed.top_hashtags_per_window(tags, "20 seconds", "3 seconds"))


def test_topic_latest_stream(spark, root, scratch):
    got = _run_waves(spark, root, "feed", scratch, pipelines.topic_latest)
    _same(got, feed.topic_latest(feed.publications(read_table(spark, root, "feed"))))


def test_topic_delivery_stream(spark, root, scratch):
    got = _run_waves(spark, root, "feed", scratch, pipelines.topic_delivery)
    f = read_table(spark, root, "feed")
    _same(got, feed.topic_delivery(feed.subscriptions(f), feed.publications(f)))


def test_hit_parade_stream(spark, root, scratch):
    got = _run_waves(spark, root, "listen_log", scratch, pipelines.hit_parade)
    plays = logs.valid_listens(read_table(spark, root, "listen_log"))
    _same(got, listens.hit_parade(listens.track_stats(listens.merge_listens(plays))))


def test_revenue_stream(spark, root, scratch):
    got = _run_waves(spark, root, "shop_log", scratch, pipelines.revenue_by_category)
    valid = logs.valid_sales(read_table(spark, root, "shop_log"))
    _same(got, sales.revenue_by_category(valid).select("category", "revenue"))


def test_result_of_one_batch_is_not_merged_again(spark, scratch, capsys):
    # Made-up log lines, one of them twice, and a null line.
    lines = ["1_1_2020 s 5 p c", "1_1_2020 s 5 p c", "2_1_2020 s 7 p ", None, "3_1_2020 s 1 q c"]
    rows = [(n, "f", line) for n, line in enumerate(lines)]
    base = f"{scratch}/one-batch-{uuid.uuid4().hex[:8]}"
    log = spark.createDataFrame(rows, SCHEMAS["shop_log"])
    log.repartition(3).write.parquet(f"{base}/in")
    want = {row.category: row.revenue for row in sales.revenue_by_category(logs.valid_sales(log)).collect()}
    for files, compact, merges in ((None, False, False), (1, False, True), (1, True, False)):
        work = f"{base}/work-{files}-{compact}"
        found = pipelines.revenue_by_category(
            spark, f"{base}/in", work, max_files=files, compact=compact
        )
        found.explain()
        assert ("Exchange" in capsys.readouterr().out) == merges
        assert {row.category: row.revenue for row in found.collect()} == want


def test_live_windows_close_once_and_fold_with_state(spark, scratch):
    import datetime as dt

    from quarry.streaming import live

    base = f"{scratch}/live-{uuid.uuid4().hex[:8]}"
    landing, work = f"{base}/landing", f"{base}/work"
    schema = "seq bigint, ts timestamp, topic string, kind string, client string, line string"
    t0 = dt.datetime(2026, 1, 1, 0, 0, 0)

    def point(seq, seconds, line):
        return (seq, t0 + dt.timedelta(seconds=seconds), "points", "pub", "c", line)

    # Made-up point messages: windows 0 and 2 early, then later points that close them.
    first = [point(1, 0, "0.1 0.1"), point(2, 1, "0.9 0.9"), point(3, 9, "0.2 0.2"),
             point(4, 1200, "0.3 0.3")]
    # A copy of message 1 and a point for window 0 that comes after window 0 has closed.
    second = [point(1, 0, "0.1 0.1"), point(5, 2, "0.5 0.5"), point(6, 2400, "0.9 0.9"),
              point(7, 2404, "0.1 0.1")]
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        live.closed_window_ratios(spark, landing, work, max_files=1)
        smoothed = live.smooth_closed_windows(spark, work)

    closed = {r.window_start: (r.n_points, r.n_inside) for r in
              spark.read.parquet(f"{work}/ratios").collect()}
    assert closed[t0] == (2, 1)  # the late point for window 0 was dropped, the copy too
    assert closed[t0 + dt.timedelta(seconds=8)] == (1, 1)
    got = [(r.window_start, r.x, r.smoothed) for r in smoothed.orderBy("window_start").collect()]
    ratios = {w: 4.0 * k / n for w, (n, k) in closed.items()}
    expect, s, w = [], None, min(ratios)
    while w <= max(ratios):
        x = ratios.get(w, 3.0)
        s = x if s is None else (s + x) / 2
        expect.append((w, x, s))
        w += dt.timedelta(seconds=4)
    assert got == expect


def test_live_top_hashtags_rank_closed_windows_once(spark, scratch):
    import datetime as dt

    from quarry.streaming import live

    base = f"{scratch}/live-top-{uuid.uuid4().hex[:8]}"
    landing, work = f"{base}/landing", f"{base}/work"
    schema = "seq bigint, ts timestamp, topic string, kind string, client string, line string"
    t0 = dt.datetime(2026, 1, 1, 0, 0, 0)

    def post(seq, seconds, line):
        return (seq, t0 + dt.timedelta(seconds=seconds), "news", "pub", "c", line)

    # Made-up posts: window 0 in both waves (the second-wave one is too late), later posts
    # move event time on so earlier windows close.
    waves = [
        [post(1, 0, "#a #b #a"), post(2, 0.5, "#b #c"), post(3, 700, "#z")],
        [post(4, 0.2, "#c #c #c"), post(5, 1400, "#y"), post(2, 0.5, "#b #c")],
    ]
    for rows in waves:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        top = live.closed_window_top_hashtags(spark, landing, work, max_files=1)
    got = sorted((r.window_start, r.rank, r.hashtag, r.n) for r in top.collect())
    assert got == [
        (t0, 1, "#a", 2), (t0, 2, "#b", 2), (t0, 3, "#c", 1),
        (t0 + dt.timedelta(seconds=700), 1, "#z", 1),
    ]
