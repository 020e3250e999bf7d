"""Hand-worked cases: small rows built here, with the answers computed by hand.

Every log line, cell, change and message below is made up for the test, including the
deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.operators import changes, feed, fleet, listens, matrix, sales, store
from quarry.sources import logs
from tests.compare import as_multiset


def _log(spark, lines, src="a.log"):
    return spark.createDataFrame(
        [(i, src, line) for i, line in enumerate(lines)], "line_no bigint, src string, line string"
    )


def test_listen_line_validity(spark):
    # Made-up log lines, several deliberately malformed.
    lines = [
        "u1 t1 1 2 3",          # plain
        "u1 t1 1 2 3   ",       # trailing spaces are removed
        "u1 t1 +1 -2 3 extra",  # signs and a sixth field are fine
        "u1 t1 1 2 3\r",        # carriage return is not a space: last field is not an integer
        "u1 t1 1.0 2 3",        # decimal counter
        "u1  t1 1 2 3",         # double space makes an empty field and shifts the rest
        "u1\tt1 1 2 3",         # tab is not a separator
        "u1 t1 1 2",            # four fields
        "",                     # empty line
        None,                   # null line
        "u1 t1 9223372036854775807 0 0",  # fits 64 bits
        "u1 t1 9223372036854775808 0 0",  # does not
    ]
    parsed = logs.parse_listen_lines(_log(spark, lines)).orderBy("line_no").collect()
    assert [r.is_valid for r in parsed] == [
        True, True, True, False, False, False, False, False, False, False, True, False,
    ]
    assert parsed[2].local_plays == 1 and parsed[2].radio_plays == -2
    bad = logs.quarantined(logs.parse_listen_lines(_log(spark, lines)))
    assert bad.count() + logs.valid_listens(_log(spark, lines)).count() == len(lines)


def test_shop_line_validity(spark):
    # Made-up sale lines, some deliberately malformed.
    lines = [
        "1_2_2019 s1 10 p1 c1",
        "01_02_2019 s1 10 p1 c1 x",   # padded date, sixth field
        "2019-02-01 s1 10 p1 c1",     # ISO date has no '_' parts
        "1_2_2019 s1 -5 p1 c1",       # negative prices are integers
        "1_2_2019 s1 5.5 p1 c1",      # decimal price
        "1_2_02019 s1 7 p1 c1",       # year text '02019'
    ]
    valid = logs.valid_sales(_log(spark, lines)).orderBy("line_no").collect()
    assert [r.line_no for r in valid] == [0, 1, 3, 5]
    assert valid[-1].year == "02019"
    total = sales.revenue_for_year(logs.valid_sales(_log(spark, lines)), 2019).first().revenue
    assert total == 10 + 10 - 5
    assert sales.revenue_for_year(logs.valid_sales(_log(spark, lines)), 1999).first().revenue == 0


def test_hit_parade_listener_definitions(spark):
    plays = logs.valid_listens(_log(spark, ["u1 a 1 0 0", "u1 b 0 0 1", "u2 b 0 0 1"]))
    stats = listens.track_stats(listens.merge_listens(plays))
    real = listens.hit_parade(stats).orderBy("rank").collect()
    assert [(r.rank, r.track_id) for r in real] == [(1, "a")]
    anyone = listens.hit_parade(stats, any_listener=True).orderBy("rank").collect()
    assert [(r.rank, r.track_id, r.listeners) for r in anyone] == [(1, "b", 2), (2, "a", 1)]


def test_hit_parade_ties_compare_by_code_point(spark):
    plays = logs.valid_listens(_log(spark, ["u1 T2 1 0 0", "u1 T10 1 0 0", "u1 Tb 1 0 0"]))
    chart = listens.hit_parade(listens.track_stats(listens.merge_listens(plays)))
    assert [r.track_id for r in chart.orderBy("rank").collect()] == ["T10", "T2", "Tb"]


def test_best_seller_tie_goes_to_smallest_name(spark):
    lines = [f"1_1_2020 s {p}" for p in ["1 b c", "1 a c", "1 b c", "1 a c", "1 c c"]]
    best = sales.best_seller_by_category(logs.valid_sales(_log(spark, lines))).collect()
    assert [(r.category, r.product, r.n_lines) for r in best] == [("c", "a", 2)]
    top = sales.top_products_by_category(logs.valid_sales(_log(spark, lines)), 2)
    assert [(r.rank, r.product) for r in top.orderBy("rank").collect()] == [(1, "a"), (2, "b")]


def test_mechanic_lists_from_hand_written_fleet(spark):
    mechanics = spark.createDataFrame(
        [(i, f"n{i}", f"p{i}", "senior") for i in range(1, 9)],
        "mechanic_id bigint, last_name string, first_name string, status string",
    )
    assigned = [3, 2, 1, 2, 6, 7, 5]
    vehicles = spark.createDataFrame(
        [(v, 1000 * v, "brand", m, "model") for v, m in enumerate(assigned, start=1)]
        + [(8, None, "brand", None, "model"), (9, 5, "brand", 99, "model")],
        "vehicle_id bigint, mileage bigint, brand string, mechanic_id bigint, model string",
    )
    assert fleet.repairs_join(vehicles, mechanics).count() == 7
    lists = {r.mechanic_id: r.vehicle_ids for r in
             fleet.mechanic_vehicles(mechanics, vehicles).collect()}
    assert lists == {1: [3], 2: [2, 4], 3: [1], 4: [], 5: [7], 6: [5], 7: [6], 8: []}
    work = {r.mechanic_id: r for r in fleet.mechanic_workload(mechanics, vehicles).collect()}
    assert work[2].n_vehicles == 2 and work[2].total_mileage == 6000
    assert work[2].avg_mileage == 3000.0
    assert work[4].n_vehicles == 0 and work[4].total_mileage == 0 and work[4].avg_mileage is None


def _matrix(spark, name, rows):
    return spark.createDataFrame(
        [(name, i, vals) for i, vals in enumerate(rows)], "matrix string, i bigint, values array<bigint>"
    )


def test_matrix_product_with_its_transpose(spark):
    a = _matrix(spark, "A", [[1, 2, 3], [4, 5, 6]]).select("i", "values")
    at = matrix.matrix_transpose(a)
    assert {r.i: r.values for r in at.collect()} == {0: [1, 4], 1: [2, 5], 2: [3, 6]}
    prod = {r.i: r.values for r in matrix.matrix_multiply(a, at).collect()}
    assert prod == {0: [14, 32], 1: [32, 77]}


def test_matrix_power_and_mismatch(spark):
    b = _matrix(spark, "B", [[1, 1], [1, 0]]).select("i", "values")
    assert {r.i: r.values for r in matrix.matrix_power(b, 5).collect()} == {0: [8, 5], 1: [5, 3]}
    assert {r.i: r.values for r in matrix.matrix_power(b, 1).collect()} == {0: [1, 1], 1: [1, 0]}
    wide = _matrix(spark, "A", [[1, 2, 3]]).select("i", "values")
    with pytest.raises(Exception, match="inner dimensions differ"):
        matrix.matrix_multiply(wide, b).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_fails_whatever_the_ansi_setting(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        big = _matrix(spark, "A", [[2**62, 2**62]]).select("i", "values")
        with pytest.raises(Exception, match="overflow"):
            matrix.matrix_add(big, big).collect()
        with pytest.raises(Exception, match="overflow"):
            matrix.scale_vectors(big, 2).collect()
        with pytest.raises(Exception, match="overflow"):
            matrix.matrix_multiply(big.where("i = 0").select("i", "values"),
                                   _matrix(spark, "B", [[1], [1]]).select("i", "values")).collect()
        lines = [f"1_1_2019 s {2**62} p c", f"1_1_2019 s {2**62} p c"]
        with pytest.raises(Exception, match="overflow"):
            sales.revenue_for_year(logs.valid_sales(_log(spark, lines)), 2019).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_malformed_matrices_are_reported(spark):
    # Made-up matrices: one ragged, one with a non-number, one well formed.
    lines = spark.createDataFrame(
        [(0, "R", 0, "1 2"), (1, "R", 1, "1 2 3"), (2, "X", 0, "1 x"), (3, "G", 0, "5 6 "),
         (4, "G", 1, "-7 8")],
        "line_id bigint, matrix string, row_no bigint, line string",
    )
    m, report = matrix.parse_matrix_lines(lines)
    assert {r.matrix for r in m.collect()} == {"G"}
    assert {(r.matrix, r.reason) for r in report.collect()} == {
        ("R", "ragged rows"), ("X", "unparsable line")
    }


def test_row_order_checks(spark):
    m = _matrix(spark, "A", [[2, 2], [3, 2, 1], [5], []])
    got = {r.i: (r.ascending, r.descending) for r in matrix.row_is_sorted(m).collect()}
    assert got == {0: (True, False), 1: (False, True), 2: (True, True), 3: (True, True)}


def _cells(spark, rows):
    return spark.createDataFrame(
        rows, "table_name string, row_key string, family string, qualifier string, value string"
    )


def _batch(spark, rows):
    return spark.createDataFrame(
        rows,
        "change_seq bigint, table_name string, row_key string, op string, family string, "
        "qualifier string, value string",
    )


def test_put_runs_after_increment(spark):
    cur = _cells(spark, [("t", "r", "f", "c", "1")])
    batch = _batch(spark, [(1, "t", "r", "put", "f", "c", "10"),
                           (2, "t", "r", "increment", "f", "c", "5")])
    out = changes.apply_changes(cur, batch).table.collect()
    assert [r.value for r in out] == ["10"]


def test_change_kinds(spark):
    cur = _cells(spark, [
        ("t", "r1", "f", "a", "x"), ("t", "r1", "f", "n", "7"), ("t", "r1", "g", "z", "1"),
        ("t", "r2", "f", "a", "y"), ("t", "r3", "f", "a", "w"), ("t", "r3", "f", "n", "oops"),
    ])
    batch = _batch(spark, [
        (1, "t", "r1", "append", "f", "a", "1"),
        (2, "t", "r1", "append", "f", "a", None),
        (3, "t", "r1", "append", "f", "a", "2"),
        (4, "t", "r1", "increment", "f", "n", "-10"),
        (5, "t", "r1", "increment", "f", "n", "two"),
        (6, "t", "r9", "increment", "f", "n", "4"),
        (7, "t", "r3", "increment", "f", "n", "1"),
        (8, "t", "r1", "delete", "g", None, None),
        (9, "t", "r2", "delete", None, None, None),
        (10, "t", "r3", "delete", None, "a", None),
        (11, "t", "r4", "truncate", None, None, None),
        (12, "t", "r5", None, "f", "a", "v"),
        (13, "t", "r6", "append", "f", "m", "s"),
        (14, "t", "r6", "increment", "f", "m", "3"),
        (15, "t", "r7", "increment", "f", "m", "3"),
        (16, "t", "r7", "append", "f", "m", "s"),
    ])
    result = changes.apply_changes(cur, batch)
    got = {(r.row_key, r.family, r.qualifier): r.value for r in result.table.collect()}
    assert got == {
        ("r1", "f", "a"): "x12",
        ("r1", "f", "n"): "-3",
        ("r3", "f", "a"): "w",
        ("r3", "f", "n"): "oops",
        ("r9", "f", "n"): "4",
        ("r6", "f", "m"): "s",
        ("r7", "f", "m"): "3s",
    }
    assert {r.change_seq for r in result.quarantined.collect()} == {11, 12}
    rejected = {(r.change_seq, r.reason) for r in result.rejected_increments.collect()}
    assert rejected == {
        (5, "value is not an integer"), (7, "cell is not an integer"),
        (14, "cell is not an integer"),
    }


def test_upsert_latest_put_wins_and_null_is_not_supplied(spark):
    cur = _cells(spark, [("t", "r", "f", "a", "old")])
    batch = _batch(spark, [(1, "t", "r", "put", "f", "a", "one"),
                           (3, "t", "r", "put", "f", "a", None),
                           (2, "t", "r", "put", "f", "a", "two"),
                           (4, "t", "new", "put", "f", "b", "b")])
    got = {(r.row_key, r.qualifier): r.value for r in changes.upsert_cells(cur, batch).collect()}
    assert got == {("r", "a"): "two", ("new", "b"): "b"}


def test_stored_listens_replace_and_accumulate(spark):
    stored = spark.createDataFrame(
        [("k1", "u", "t", 1, 1, 1), ("k0", "u", "t", 9, 9, 9), ("k2", "v", "t", None, 4, 4)],
        "row_key string, user_id string, track_id string, local_plays bigint, "
        "radio_plays bigint, skips bigint",
    )
    loaded = spark.createDataFrame(
        [("u", "t", 2, 0, 1), ("w", "t", 1, 1, 1)],
        "user_id string, track_id string, local_plays bigint, radio_plays bigint, skips bigint",
    )
    rep = {(r.user_id, r.track_id): tuple(r)[2:] for r in
           listens.load_listens_replace(stored, loaded).collect()}
    assert rep == {("u", "t"): (2, 0, 1), ("v", "t"): (None, 4, 4), ("w", "t"): (1, 1, 1)}
    acc = {(r.user_id, r.track_id): tuple(r)[2:] for r in
           listens.load_listens_accumulate(stored, loaded).collect()}
    assert acc == {("u", "t"): (3, 1, 2), ("v", "t"): (None, 4, 4), ("w", "t"): (1, 1, 1)}


def test_hashtags_keep_case_and_punctuation(spark):
    pubs = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), "x", "pub", "c", "#a #A #a, #a # b#c  ")],
        "seq bigint, ts timestamp, topic string, kind string, client string, line string",
    )
    totals = {r.hashtag: r.n for r in feed.hashtag_totals(feed.extract_hashtags(pubs)).collect()}
    assert totals == {"#a": 2, "#A": 1, "#a,": 1, "#": 1}
    positions = [r.pos for r in feed.extract_hashtags(pubs).orderBy("pos").collect()]
    assert positions == [0, 1, 2, 3, 4]


def test_smoothing_fills_empty_windows(spark):
    ratios = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 0, 0, 0), 4.0), (dt.datetime(2026, 1, 1, 0, 0, 8), 2.0)],
        "window_start timestamp, ratio double",
    )
    got = [(r.x, r.smoothed) for r in feed.smoothed_ratio(ratios).orderBy("window_start").collect()]
    assert got == [(4.0, 4.0), (3.0, 3.5), (2.0, 2.75)]


def test_points_parse_and_ratio(spark):
    t = dt.datetime(2026, 1, 1, 0, 0, 1)
    # Made-up point lines, several deliberately unparsable.
    lines = ["0.5 0.5", "0.9 0.9 extra", "nan 0.1", "0.1", "", "1e-1 -2E-1 ", "0.1,0.2",
             " 0.1 0.2", "1e999 0"]
    pubs = spark.createDataFrame(
        [(i, t, "points", "pub", "c", ln) for i, ln in enumerate(lines)],
        "seq bigint, ts timestamp, topic string, kind string, client string, line string",
    )
    row = feed.window_ratio(feed.points(pubs)).first()
    assert (row.n_points, row.n_inside) == (3, 2)
    assert row.ratio == pytest.approx(4 * 2 / 3)


def test_price_range_is_strict_and_discount_keeps_nulls(spark):
    products = spark.createDataFrame(
        [("a", "c", "A", 10.0), ("b", "c", "B", 15.0), ("c", "c", "C", 20.0), ("d", "c", "D", None)],
        "product_id string, category_id string, name string, price double",
    )
    assert [r.product_id for r in store.price_range(products, 10.0, 20.0).collect()] == ["b"]
    disc = {r.product_id: r.price for r in store.apply_discount(products, 110).collect()}
    assert disc["a"] == pytest.approx(-1.0) and disc["d"] is None


def test_weighted_average(spark):
    products = spark.createDataFrame(
        [("p1", "c", "A", 10.0), ("p2", "c", "B", 20.0), ("p3", "e", "C", 5.0)],
        "product_id string, category_id string, name string, price double",
    )
    sales_ = spark.createDataFrame(
        [("s1", "p1"), ("s2", "p2"), ("s3", "p2"), ("s4", "p2"), ("s5", None)],
        "sale_id string, product_id string",
    )
    got = {r.category_id: (r.avg_price, r.total_weight) for r in
           store.weighted_average_price(sales_, products).collect()}
    assert got == {"c": (17.5, 4), "e": (None, 0)}


def test_counts_by_category_lose_no_sale(spark):
    products = spark.createDataFrame(
        [("p1", "c1"), ("p2", None), ("p3", "c9"), ("p4", "c2")], "product_id string, category_id string"
    )
    categories = spark.createDataFrame(
        [("c1", "hifi"), ("c2", None), ("c3", "hifi")], "category_id string, label string"
    )
    sales_ = spark.createDataFrame(
        [("s1", "p1"), ("s2", "p2"), ("s3", "p3"), ("s4", "p4"), ("s5", "px"), ("s6", None)],
        "sale_id string, product_id string",
    )
    got = {r.category: r.n_sales for r in
           store.sales_count_by_category(sales_, products, categories).collect()}
    assert got == {"hifi": 1, "none": 1, "c9": 1, "": 1, "px": 1}
    assert sum(got.values()) == 5


def test_positions_are_dense_across_many_partitions(spark):
    from quarry.operators.ordering import with_position

    rows = [(f"f{i % 7}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "src string, line_no bigint").repartition(13)
    got = {r.line_no: r.pos for r in with_position(df, ["src", "line_no"]).collect()}
    want = {ln: p for p, (_, ln) in enumerate(sorted(rows))}
    assert got == want


def test_stream_restart_counts_each_row_once(spark, scratch):
    from quarry.streaming import pipelines

    landing = f"{scratch}/stream-landing"
    work = f"{scratch}/stream-work"
    schema = "seq bigint, ts timestamp, topic string, kind string, client string, line string"
    t = dt.datetime(2026, 1, 1)
    first = [(1, t, "x", "pub", "c", "#a #b"), (2, t, "x", "pub", "c", "#a")]
    second = [(2, t, "x", "pub", "c", "#a"),  # a redelivered copy arriving after the restart
              (3, t + dt.timedelta(hours=5), "x", "pub", "c", "#b"),
              (4, t, "x", "pub", "c", "#a late")]
    spark.createDataFrame(first, schema).write.mode("append").parquet(landing)
    pipelines.hashtag_totals(spark, landing, work, max_files=1)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(landing)
    out = pipelines.hashtag_totals(spark, landing, work, max_files=1)
    again = pipelines.hashtag_totals(spark, landing, work, max_files=1)
    assert as_multiset(out.collect()) == as_multiset([("#a", 3), ("#b", 2)])
    assert as_multiset(again.collect()) == as_multiset(out.collect())
    top = pipelines.top_hashtags(spark, landing, f"{scratch}/stream-top", max_files=1)
    assert {(r.rank, r.hashtag, r.n) for r in top.collect()} == {
        (1, "#a", 3), (2, "#b", 1), (1, "#b", 1)
    }


def test_stream_compaction_keeps_results(spark, scratch):
    from quarry.streaming import pipelines

    landing = f"{scratch}/compact-landing"
    schema = "seq bigint, ts timestamp, topic string, kind string, client string, line string"
    t = dt.datetime(2026, 1, 1)
    results = []
    for wave in range(4):
        rows = [(10 * wave + i, t + dt.timedelta(seconds=i), "x", "pub", "c", f"#t{i % 3} #all")
                for i in range(5)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        compacted = pipelines.hashtag_totals(
            spark, landing, f"{scratch}/compact-work", max_files=1, compact=wave % 2 == 1
        )
        plain = pipelines.hashtag_totals(spark, landing, f"{scratch}/plain-work", max_files=1)
        results.append((as_multiset(compacted.collect()), as_multiset(plain.collect())))
    for compacted, plain in results:
        assert compacted == plain
    assert results[-1][1][("#all", 20)] == 1
    snapshots = spark.read.parquet(f"{scratch}/compact-work/partials_snapshots")
    assert snapshots.select("upto").distinct().count() >= 1


def test_smoothing_carries_over_long_gaps(spark):
    start = dt.datetime(2026, 1, 1)
    seen = {0: 4.0, 1: 1.0, 990: 2.5, 991: 3.5, 1500: 0.5, 2100: 3.9}
    rows = [(start + dt.timedelta(seconds=4 * n), x) for n, x in seen.items()]
    ratios = spark.createDataFrame(rows, "window_start timestamp, ratio double")
    got = [r.smoothed for r in feed.smoothed_ratio(ratios).orderBy("window_start").collect()]
    want = [seen[0]]
    for n in range(1, 2101):
        want.append((want[-1] + seen.get(n, feed.DEFAULT_RATIO)) / 2)
    assert got == pytest.approx(want, rel=1e-12)


def test_rare_shares_get_more_counters(spark):
    tags = spark.range(30_000).selectExpr("concat('#', if(id % 500 = 0, 'x', string(id))) AS hashtag")
    assert [tuple(r) for r in feed.approx_top_hashtags(tags, share=0.001).collect()] == [("#x", 60)]
