"""Catalog tables, text sinks and the log ingest: what is written can be read back whole."""

from __future__ import annotations

import glob
import os

import pytest

from quarry.operators import matrix, sales
from quarry.plans import jobs
from quarry.session import run_folder, run_namespace
from quarry.sources import catalog, logs
from quarry.sources.tables import read_table


def _strip_file_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_create_if_missing_then_drop_empty_namespace(spark):
    ns, folder = run_namespace(spark, "t", create=False)
    first = catalog.create_table_if_missing(spark, ns, "m", "id bigint, name string", folder)
    second = catalog.create_table_if_missing(spark, ns, "m", "id bigint, name string", folder)
    assert first.first().created and not second.first().created
    dropped = catalog.drop_table_and_empty_namespace(spark, ns, "m").first()
    assert dropped.table_dropped and dropped.namespace_dropped
    assert not spark.catalog.databaseExists(ns)
    again = catalog.drop_table_and_empty_namespace(spark, ns, "m").first()
    assert not again.table_dropped and not again.namespace_dropped


def test_namespace_with_other_tables_is_kept(spark):
    ns, _ = run_namespace(spark, "t")
    df = spark.createDataFrame([(1, "a")], "id bigint, name string")
    catalog.create_table_as(df, f"{ns}.a")
    catalog.create_table_as(df, f"{ns}.b")
    out = catalog.drop_table_and_empty_namespace(spark, ns, "a").first()
    assert out.table_dropped and not out.namespace_dropped
    with pytest.raises(Exception):
        catalog.create_table_as(df, f"{ns}.b")


def test_copy_rejects_same_destination(spark, data_dir):
    with pytest.raises(ValueError):
        jobs.copy_table(spark, f"{data_dir}/sf0.001", "students", "students")


def test_key_value_text_sink(spark, data_dir):
    out = sales.revenue_by_category(logs.valid_sales(read_table(spark, f"{data_dir}/sf0.001", "shop_log")))
    folder = run_folder(spark, "kv")
    catalog.write_key_value_text(out, "category", "revenue", folder)
    lines = sorted(r.value for r in spark.read.text(folder).collect())
    assert lines == sorted(r.line for r in out.collect())
    with pytest.raises(Exception):
        catalog.write_key_value_text(out, "category", "revenue", folder)


def test_matrix_text_file_is_in_row_order(spark):
    rows = [(i, [i, -i, 2 * i]) for i in range(50)]
    m = spark.createDataFrame(rows, "i bigint, values array<bigint>").repartition(7)
    folder = run_folder(spark, "mtext")
    matrix.write_matrix_text(m, folder)
    text = []
    for part in sorted(glob.glob(os.path.join(_strip_file_scheme(folder), "part-*"))):
        with open(part) as fh:
            text.extend(line.rstrip("\n") for line in fh)
    assert text == [f"({i} {-i} {2 * i})" for i in range(50)]


def test_ingest_splits_every_line_once(spark, data_dir):
    root = f"{data_dir}/odd"
    log = read_table(spark, root, "listen_log")
    folder = run_folder(spark, "ingest")
    valid, bad, counts = logs.ingest_log(logs.parse_listen_lines(log), folder, logs.LISTEN_COLUMNS)
    n = {r.status: r.n_lines for r in counts.collect()}
    assert valid.count() == n["valid"] and bad.count() == n["quarantined"]
    assert n["valid"] + n["quarantined"] == log.count()
    ids = {r.line_no for r in valid.select("line_no").collect()}
    ids |= {r.line_no for r in bad.select("line_no").collect()}
    assert len(ids) == log.count()


def test_command_line_lists_and_runs_jobs(spark, data_dir, capsys):
    from quarry.__main__ import available_jobs, main

    assert {"hit_parade", "price_range", "stream_top_hashtags"} <= set(available_jobs())
    main(["price_range", f"{data_dir}/sf0.001", "--show", "3"])
    assert "product_id" in capsys.readouterr().out
