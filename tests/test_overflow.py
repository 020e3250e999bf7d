"""Only totals have to fit 64 bits: neither partial sums nor batches change an outcome."""

from __future__ import annotations

import uuid

import pytest

from quarry.operators import changes, listens
from quarry.sources.tables import SCHEMAS
from quarry.streaming import pipelines

TOP = 2**63 - 1


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_increments(spark, ansi):
    cells = [("t", "r", "f", q, v) for q, v in (("text", "x"), ("low", "-10"), ("top", "1"))]
    current = spark.createDataFrame(
        cells, "table_name string, row_key string, family string, qualifier string, value string"
    )
    steps = [("text", TOP), ("text", TOP), ("low", TOP), ("low", 5)]
    batch = [(n, "t", "r", "increment", "f", q, str(v)) for n, (q, v) in enumerate(steps)]
    applied = changes.increment_cells(current, spark.createDataFrame(batch, SCHEMAS["cell_changes"]))
    values = {r.qualifier: r.value for r in applied.table.collect()}
    assert values == {"text": "x", "low": str(TOP - 5), "top": "1"}
    assert sorted(r.change_seq for r in applied.rejected_increments.collect()) == [0, 1]
    over = spark.createDataFrame(
        [(1, "t", "r", "increment", "f", "top", str(TOP))], SCHEMAS["cell_changes"]
    )
    with pytest.raises(Exception, match="64-bit overflow"):
        changes.increment_cells(current, over).table.collect()


def test_accumulated_listens(spark, ansi):
    counters = "local_plays long, radio_plays long, skips long"
    stored = spark.createDataFrame(
        [("ut", "u", "t", TOP, 1, 1)], f"row_key string, user_id string, track_id string, {counters}"
    )
    loaded = spark.createDataFrame(
        [("u", "t", 5, 0, 0)], f"user_id string, track_id string, {counters}"
    )
    with pytest.raises(Exception, match="64-bit overflow"):
        listens.load_listens_accumulate(stored, loaded).collect()


@pytest.mark.parametrize("files", [1, 3])
def test_streamed_revenue_in_any_batches(spark, scratch, files):
    base = f"{scratch}/overflow-{uuid.uuid4().hex[:8]}"
    prices = [TOP, 5, 7]
    lines = [(n, "f", f"1_1_2020 s {p} p{n} c") for n, p in enumerate(prices)]
    # Made-up lines; the listening counters add up beyond 64 bits before the last one.
    for n in range(files):
        rows = spark.createDataFrame(lines[n::files], SCHEMAS["shop_log"])
        rows.coalesce(1).write.mode("append").parquet(f"{base}/in")
    with pytest.raises(Exception, match="64-bit overflow"):
        pipelines.revenue_by_category(spark, f"{base}/in", f"{base}/work", max_files=1).collect()
    plays = [(0, "f", f"u t {TOP} 0 0"), (1, "f", "u t 9 0 0"), (2, "f", "u t -9 0 0")]
    for n in range(files):
        rows = spark.createDataFrame(plays[n::files], SCHEMAS["listen_log"])
        rows.coalesce(1).write.mode("append").parquet(f"{base}/plays")
    chart = pipelines.hit_parade(spark, f"{base}/plays", f"{base}/chart", max_files=1)
    assert [r.score for r in chart.collect()] == [TOP]
