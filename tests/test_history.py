"""Reading the store's history as of a batch equals applying the batches one by one."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from quarry.operators import changes, history
from quarry.plans import jobs
from quarry.sources.cells import CELL_COLUMNS, current_table
from quarry.sources.tables import SCHEMAS, read_table
from tests.compare import as_multiset, diff


def test_made_up_batches(spark):
    cells = [("a", "1", 5), ("a", "1", 5), ("a", "0", 3), ("b", "x", 4), ("n", None, 2)]
    versions = spark.createDataFrame(
        [("t", "r", "f", q, v, n) for q, v, n in cells], SCHEMAS["cell_versions"]
    )
    batch = [
        (7, 1, "t", "r", "increment", "f", "a", "2"),
        (7, 2, "t", "r", "truncate", "f", "a", "2"),
        (7, 3, "t", "r", "put", "f", "b", "x"),
        (9, 4, "t", "r", "delete", "f", "a", None),
        (9, 5, "t", "s", "append", "f", "c", "new"),
        (11, 6, "t", "r", "put", "f", "a", "3"),
    ]
    batches = spark.createDataFrame(batch, SCHEMAS["cell_batches"])
    name = f"history_{uuid.uuid4().hex[:8]}"
    found = history.record_batches(versions, batches, name, f"{name}_quarantine")
    rows = sorted(
        (r.version, r.row_key, r.qualifier, r.value, r.deleted) for r in found.collect()
    )
    assert rows == [
        (2, "r", "n", None, False),
        (3, "r", "a", "0", False),
        (4, "r", "b", "x", False),
        (5, "r", "a", "1", False),
        (6, "r", "a", "3", False),
        (7, "r", "a", None, True),
        (7, "s", "c", "new", False),
        (8, "r", "a", "3", False),
    ]
    assert [r.change_seq for r in spark.table(f"{name}_quarantine").collect()] == [2]


def test_a_batch_takes_only_the_rows_it_names(spark, monkeypatch):
    cells = [("r", "a", "1", 5), ("r", "b", None, 4), ("s", "a", "7", 6), ("s", "a", "7", 6)]
    versions = spark.createDataFrame(
        [("t", row, "f", q, v, n) for row, q, v, n in cells], SCHEMAS["cell_versions"]
    )
    batch = [
        (1, 1, "t", "r", "delete", "f", "a", None),
        (1, 2, "t", "r", "put", "f", "c", "2"),
        (2, 3, "t", "s", "append", "f", "a", None),
        (3, 4, "t", "r", "increment", "f", "a", "3"),
        (3, 5, "t", "r", "put", "f", "b", None),
    ]
    batches = spark.createDataFrame(batch, SCHEMAS["cell_batches"])
    taken = []

    def watched(current, batch):
        taken.append(sorted((r.row_key, r.qualifier, r.value) for r in current.collect()))
        return changes.apply_changes(current, batch)

    monkeypatch.setattr(history, "apply_changes", watched)
    name = f"history_{uuid.uuid4().hex[:8]}"
    found = history.record_batches(versions, batches, name, f"{name}_quarantine")
    assert taken == [
        [("r", "a", "1"), ("r", "b", None)],
        [("s", "a", "7")],
        [("r", "b", None), ("r", "c", "2")],
    ]
    rows = sorted(
        (r.version, r.row_key, r.qualifier, r.value, r.deleted)
        for r in found.where("version > 6").collect()
    )
    assert rows == [(7, "r", "a", None, True), (7, "r", "c", "2", False), (9, "r", "a", "3", False)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_batches(spark, data_dir, name):
    root = f"{data_dir}/{name}"
    kept = jobs.store_version_history(spark, root)
    versions, batches = (read_table(spark, root, t) for t in ("cell_versions", "cell_batches"))
    last = versions.agg(F.max("version")).first()[0]
    store = current_table(versions)
    for position in range(1, 4):
        batch = batches.where(F.col("batch_no") == sorted(
            r[0] for r in batches.select("batch_no").distinct().collect())[position - 1])
        store = changes.apply_changes(store, batch).table.checkpoint()
        found = history.store_as_of(kept, last + position).select(*CELL_COLUMNS).collect()
        want = store.select(*CELL_COLUMNS).collect()
        assert as_multiset(found) == as_multiset(want), diff(found, want)
