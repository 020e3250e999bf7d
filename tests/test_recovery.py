"""Quarantined listening lines: what is recovered, and that it is recovered once."""

from __future__ import annotations

import re
import uuid

import pytest

from quarry.plans import jobs
from quarry.sources import logs, recovery
from quarry.sources.tables import read_table


def stored(spark, log):
    name = f"recovery_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/{name}"
    logs.ingest_log(logs.parse_listen_lines(log), folder, logs.LISTEN_COLUMNS, name, "log")
    return f"{name}.log_quarantine", f"{name}.log_valid"


def made_up(spark, lines):
    rows = [(n, "f", line) for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_no bigint, src string, line string")


def test_lines_move_once(spark):
    """The log lines are made up for the test, some with wrong separators."""
    lines = ["u t 1 2 3", " u\tt  4 5 6\r", "u t x 2 3", None, "", "\t", "u\nv t 1 2\t \t3", "u  t 1 2"]
    quarantine, valid = stored(spark, made_up(spark, lines))
    before = spark.table(quarantine).collect()
    got = {r.line_no: tuple(r)[1:] for r in recovery.recover_listens(spark, quarantine, valid).collect()}
    lost = (False, None, None, None, None, None)
    assert got == {
        1: (True, "u", "t", 4, 5, 6), 2: lost, 3: lost, 4: lost, 5: lost,
        6: (True, "u\nv", "t", 1, 2, 3), 7: lost,
    }
    assert sorted(r.line_no for r in spark.table(valid).collect()) == [0, 1, 6]
    left = spark.table(quarantine).collect()
    assert len(left) == 5
    assert {tuple(r) for r in left} == {tuple(r) for r in before if r.line_no not in (1, 6)}

    again = recovery.recover_listens(spark, quarantine, valid)
    assert again.count() == 5 and again.where("recovered").isEmpty()
    assert spark.table(valid).count() == 3


def test_a_run_that_stopped_half_way_is_repeated(spark):
    quarantine, valid = stored(spark, made_up(spark, ["u  t 1 2 3", "bad"]))
    # The plays were added, but the quarantine did not change over yet.
    spark.createDataFrame([(0, "u", "t", 1, 2, 3)], spark.table(valid).schema).write.insertInto(valid)
    recovery.recover_listens(spark, quarantine, valid)
    assert spark.table(valid).count() == 1
    assert [r.line for r in spark.table(quarantine).collect()] == ["bad"]


@pytest.mark.parametrize("lines", [[], ["u t 1 2 3"]])
def test_nothing_in_quarantine(spark, lines):
    quarantine, valid = stored(spark, made_up(spark, lines))
    assert recovery.recover_listens(spark, quarantine, valid).isEmpty()
    assert spark.table(valid).count() == len(lines)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovery_job(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    log = logs.parse_listen_lines(read_table(spark, root, "listen_log"))
    want = {}
    for r in log.where("not is_valid").select("line_no", "line").collect():
        fields = re.sub("[ \t\r]+", " ", r.line or "").strip(" ").split(" ")
        ok = len(fields) >= 5 and all(re.fullmatch("[+-]?[0-9]+", f) for f in fields[2:5])
        ok = ok and all(-(2**63) <= int(f) < 2**63 for f in fields[2:5])
        want[r.line_no] = (True, *fields[:2], *map(int, fields[2:5])) if ok else (False, *[None] * 5)
    got = {r.line_no: tuple(r)[1:] for r in jobs.recover_quarantined_listens(spark, root).collect()}
    assert got == want and any(v[0] for v in want.values())
