"""Live reports against a plain calculation, for several splits of the input into batches."""

from __future__ import annotations

import math
import uuid
from collections import Counter, defaultdict
from datetime import timezone

import pytest

from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming import arrivals
from quarry.streaming.micro_batch import file_stream

DELAY = 600


def in_time(messages, size):
    """(window start in seconds, message) of every message that came before its window closed."""
    for m in messages:
        ts, arrived = (t.replace(tzinfo=timezone.utc).timestamp() for t in (m.ts, m.arrived_at))
        start = math.floor(ts / size) * size
        if arrived < start + size + DELAY:
            yield start, m


def plain_chart(messages):
    counts = defaultdict(Counter)
    for start, m in in_time(messages, 1):
        counts[start].update(f for f in (m.line or "").split(" ") if f.startswith("#"))
    return sorted(
        (start, rank, tag, n)
        for start, tags in counts.items()
        for rank, (tag, n) in enumerate(sorted(tags.items(), key=lambda t: (-t[1], t[0]))[:10], 1)
    )


def plain_series(points):
    """``points`` maps each window's start to a list of whether its points lie inside."""
    out, smoothed = [], None
    for start in range(min(points), max(points) + 1, 4):
        own = points.get(start)
        x = 4 * sum(own) / len(own) if own else 3.0
        smoothed = x if smoothed is None else (smoothed + x) / 2
        out.append((start, x, smoothed))
    return out


@pytest.fixture(scope="module")
def messages(spark, data_dir):
    return sorted(
        read_table(spark, f"{data_dir}/sf0.001", "live_feed").collect(), key=lambda m: m.arrived_at
    )


def run(spark, scratch, messages, waves, follow):
    base = f"{scratch}/arrivals-{uuid.uuid4().hex[:8]}"
    size = -(-len(messages) // waves)
    for n in range(waves):
        part = spark.createDataFrame(messages[n * size : (n + 1) * size], SCHEMAS["live_feed"])
        part.coalesce(2).write.mode("append").parquet(f"{base}/in")
        stream = file_stream(spark, f"{base}/in", SCHEMAS["live_feed"])
        found = follow(stream, f"{base}/work", ended=n == waves - 1)
    return found.selectExpr("unix_seconds(window_start) as start", "*").drop("window_start")


@pytest.mark.parametrize("waves", [1, 2, 5])
def test_top_hashtags(spark, scratch, messages, waves):
    found = run(spark, scratch, messages, waves, arrivals.top_hashtags)
    assert sorted(tuple(r) for r in found.collect()) == plain_chart(messages)


@pytest.mark.parametrize("waves", [1, 2, 5])
def test_smoothed_ratio(spark, scratch, messages, waves):
    found = sorted(
        tuple(r) for r in run(spark, scratch, messages, waves, arrivals.smoothed_ratio).collect()
    )
    points = defaultdict(list)
    for start, m in in_time((m for m in messages if m.topic == "points"), 4):
        try:
            x, y = map(float, (m.line or "").rstrip(" ").split(" ")[:2])
        except ValueError:
            continue
        if math.isfinite(x) and math.isfinite(y):
            points[start].append(x * x + y * y <= 1)
    expected = plain_series(points)
    assert [f[0] for f in found] == [e[0] for e in expected]
    for f, e in zip(found, expected, strict=True):
        assert f[1:] == pytest.approx(e[1:], abs=1e-9)


def test_nothing_is_reported_before_it_closes(spark, scratch, messages):
    base = f"{scratch}/arrivals-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame(messages, SCHEMAS["live_feed"]).write.parquet(f"{base}/in")
    stream = file_stream(spark, f"{base}/in", SCHEMAS["live_feed"])
    found = arrivals.top_hashtags(stream, f"{base}/work").selectExpr("unix_seconds(window_start)")
    now = messages[-1].arrived_at.replace(tzinfo=timezone.utc).timestamp()
    starts = {r[0] for r in found.collect()}
    assert starts == {r[0] for r in plain_chart(messages) if r[0] + 1 + DELAY <= now}
