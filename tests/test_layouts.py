"""Tables as a single file and as a folder of part files, clean and empty logs, exact sums."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.arith import exact_sum
from quarry.operators import listens
from quarry.plans import jobs
from quarry.sources import logs
from tests.compare import as_multiset, diff

STREAMS = [
    (jobs.stream_ingest_feed, "feed"),
    (jobs.stream_window_ratio, "feed"),
    (jobs.stream_smoothed_ratio, "feed"),
    (jobs.stream_top_hashtags, "feed"),
    (jobs.stream_top_hashtags_sliding, "feed"),
    (jobs.hashtag_totals, "feed"),
    (jobs.stream_topic_latest, "feed"),
    (jobs.stream_topic_delivery, "feed"),
    (jobs.stream_hit_parade, "listen_log"),
    (jobs.stream_revenue_by_category, "shop_log"),
]


@pytest.fixture(scope="module")
def folders(spark, data_dir, scratch):
    """The streamed tables of the smallest data set, each as a folder of part files."""
    for table in ("feed", "listen_log", "shop_log"):
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
        rows.repartition(3).write.parquet(f"{scratch}/parts/{table}.parquet")
    return f"{scratch}/parts"


@pytest.mark.parametrize("job, table", STREAMS, ids=lambda x: getattr(x, "__name__", x))
def test_streams_read_either_layout(spark, data_dir, folders, job, table):
    one = job(spark, f"{data_dir}/sf0.001").collect()
    many = job(spark, folders).collect()
    assert one and as_multiset(one) == as_multiset(many), diff(one, many)


@pytest.mark.parametrize("lines", [["u t 1 2 3", "u t 1 2 3 x"], ["u t 1", ""], ["u t 1 2 3", ""], []])
def test_log_ingest_takes_any_log(spark, scratch, request, lines):
    # Made-up log lines: all valid, none valid, both, no lines.
    name = f"any_{abs(hash(request.node.name))}"
    log = spark.createDataFrame(
        [(n, "f", line) for n, line in enumerate(lines)], "line_no bigint, src string, line string"
    )
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}'")
    valid, bad, _ = logs.ingest_log(
        logs.parse_listen_lines(log), f"{scratch}/{name}/log", logs.LISTEN_COLUMNS, name
    )
    n_valid = sum(line.startswith("u t 1 2 3") for line in lines)
    assert (valid.count(), bad.count()) == (n_valid, len(lines) - n_valid)
    assert spark.table(f"{name}.log_valid").count() == n_valid
    assert spark.table(f"{name}.log_quarantine").columns == logs.QUARANTINE_COLUMNS
    assert spark.table(f"{name}.log_quarantine").count() == len(lines) - n_valid


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sums_fail_only_when_the_total_does_not_fit(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        top = 2**63 - 1
        values = spark.createDataFrame([(top,), (5,), (-5,), (None,)], "v bigint")
        assert values.agg(exact_sum("v")).first()[0] == top
        assert values.where("v is null").agg(exact_sum("v")).first()[0] is None
        with pytest.raises(Exception, match="overflow"):
            values.where("v > 0").agg(exact_sum("v")).collect()
        plays = spark.createDataFrame(
            [("u", "t", top, 1, 0)],
            "user_id string, track_id string, local_plays bigint, radio_plays bigint, skips bigint",
        )
        with pytest.raises(Exception, match="overflow"):
            listens.track_stats(plays).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_empty_user_id_counts_as_a_listener(spark):
    plays = spark.createDataFrame([("", "t"), ("a", "t"), ("a", "t")], "user_id string, track_id string")
    [row] = listens.approx_track_listeners(plays).select(F.round("users").cast("int")).collect()
    assert row[0] == 2
