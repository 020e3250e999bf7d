"""Every job that has a plain-SQL statement against it, run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from quarry.plans import jobs, plain_sql
from tests.compare import as_multiset, diff

TABLES = [
    "listen_log", "shop_log", "sale_records", "product_dim", "category_dim", "vehicle_models",
    "mechanics", "vehicles", "cell_versions", "cell_changes", "feed", "matrix_lines",
]

CHECKED = sorted(
    name.lower()
    for name in dir(plain_sql)
    if name.isupper() and not name.startswith("_") and hasattr(jobs, name.lower())
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", CHECKED)
def test_matches_plain_sql(spark, root, name):
    expected = duck(root).sql(getattr(plain_sql, name.upper())).fetchall()
    got = getattr(jobs, name)(spark, root).collect()
    assert as_multiset(got) == as_multiset(expected), diff(got, expected)
