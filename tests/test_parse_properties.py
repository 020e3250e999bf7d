"""Line validation checked against a plain-Python statement of the same rule on generated
lines; every line here is made up by the generator, many of them deliberately malformed."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.sources import logs

INT = re.compile(r"[+-]?[0-9]+")


def as_int64(text):
    if text is None or not INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def python_listen_rule(line):
    if line is None:
        return None
    f = line.rstrip(" ").split(" ")
    if len(f) < 5:
        return None
    nums = [as_int64(x) for x in f[2:5]]
    if any(v is None for v in nums):
        return None
    return (f[0], f[1], *nums)


def python_shop_rule(line):
    if line is None:
        return None
    f = line.rstrip(" ").split(" ")
    if len(f) < 5 or len(f[0].split("_")) < 3:
        return None
    price = as_int64(f[2])
    if price is None:
        return None
    return (f[0], f[0].split("_")[2], f[1], price, f[3], f[4])


pieces = st.sampled_from(
    ["u1", "T0004242", "", "12", "-3", "+7", "007", "1.0", "x", "9223372036854775808",
     "1_2_2019", "01_02_2019", "2019-02-01", "1__", "hifi", "HIFI", "\t", "\r", "é", "#"]
)
lines = st.one_of(
    st.none(),
    st.lists(pieces, min_size=0, max_size=7).map(" ".join),
    st.tuples(st.lists(pieces, min_size=0, max_size=7).map(" ".join),
              st.sampled_from(["", " ", "   ", "\r", " \t"])).map("".join),
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines, min_size=1, max_size=40))
def test_listen_and_shop_rules(spark, batch):
    df = spark.createDataFrame(
        [(i, "f", x) for i, x in enumerate(batch)], "line_no bigint, src string, line string"
    )
    got = {r.line_no: (r.user_id, r.track_id, r.local_plays, r.radio_plays, r.skips)
           for r in logs.valid_listens(df).collect()}
    want = {i: v for i, x in enumerate(batch) if (v := python_listen_rule(x)) is not None}
    assert got == want
    got = {r.line_no: (r.date, r.year, r.store, r.price, r.product, r.category)
           for r in logs.valid_sales(df).collect()}
    want = {i: v for i, x in enumerate(batch) if (v := python_shop_rule(x)) is not None}
    assert got == want
