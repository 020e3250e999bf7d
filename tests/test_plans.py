"""Plan-shape guards: no query pairs every row with every other, and scans read only the
columns a query needs."""

from __future__ import annotations

import inspect
import re

import pytest

from quarry.plans import jobs

BATCH_JOBS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and not name.startswith("stream_") and name != "hashtag_totals"
]


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_all_pairs_joins(spark, data_dir, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"), capsys)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "name, table, allowed",
    [
        ("merge_listens", "listen_log", {"line"}),
        ("revenue_for_year", "shop_log", {"line"}),
        ("registrations_by_brand", "vehicles", {"model_id", "first_year"}),
        ("sales_count_by_category", "sale_records", {"product_id"}),
        ("letter_count", "feed", {"seq", "topic", "kind", "line"}),
        ("extract_hashtags", "feed", {"seq", "kind", "line"}),
    ],
)
def test_scans_prune_columns(spark, data_dir, capsys, name, table, allowed):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"), capsys)
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*" + table + r"\.parquet", plan)
    assert scans, plan
    for cols in scans:
        read = {re.sub(r"#\d+L?$", "", c.strip()) for c in cols.split(",")}
        assert read <= allowed, (read, allowed)


def test_year_filter_reaches_the_scan(spark, data_dir, capsys):
    plan = _plan(jobs.registrations_by_brand(spark, f"{data_dir}/sf0.001", 2020), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(first_year,2020\)", plan), plan
