"""Approximate jobs checked against exact brute-force answers on the same tables."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from quarry.operators import feed, listens, sales
from quarry.plans import jobs
from quarry.sources import logs
from quarry.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_track_listener_estimates(spark, root):
    plays = logs.valid_listens(read_table(spark, root, "listen_log"))
    exact = {
        r.track_id: r.n
        for r in plays.groupBy("track_id").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    est = {r.track_id: r.users for r in listens.approx_track_listeners(plays).collect()}
    assert est.keys() == exact.keys()
    for track, n in exact.items():
        if n < 100:
            assert est[track] == n, track
        else:
            assert abs(est[track] - n) <= 0.05 * n, track


def test_price_quantiles_rank_error(spark, root):
    valid = logs.valid_sales(read_table(spark, root, "shop_log"))
    prices: dict[str, list[int]] = {}
    for r in valid.select("category", "price").collect():
        prices.setdefault(r.category, []).append(r.price)
    got = {r.category: r for r in sales.approx_price_quantiles_by_category(valid).collect()}
    assert got.keys() == prices.keys()
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        row = got[cat]
        assert row.n_lines == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in values
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
            target = q * n
            # Some rank held by this value lies within 1% of n of the exact rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (cat, q)


def test_heavy_hitter_bounds(spark, root):
    tags = feed.extract_hashtags(feed.publications(read_table(spark, root, "feed")))
    exact = {r.hashtag: r.n for r in feed.hashtag_totals(tags).collect()}
    total = sum(exact.values())
    got = {r.hashtag: r.n for r in jobs.approx_top_hashtags(spark, root).collect()}
    for tag, n in exact.items():
        if n >= 0.01 * total:
            assert tag in got
        if n < 0.005 * total:
            assert tag not in got
    for tag, n in got.items():
        assert exact[tag] <= n <= exact[tag] + 0.001 * total
