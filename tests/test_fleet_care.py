"""Link checks, owner erasure and vehicle sharing against plain loops over the rows."""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict

import pytest

from quarry.operators import assignment, erasure, fleet, links
from quarry.plans import jobs
from quarry.sources import cells
from quarry.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def shared(vehicles, mechanics):
    """Expected assignment of {vehicle: mechanic} to the mechanics."""
    held = {m: sorted(v for v, own in vehicles.items() if own == m) for m in mechanics}
    share, extra = divmod(len(vehicles), len(mechanics))
    order = sorted(mechanics, key=lambda m: (-len(held[m]), m))
    quota = {m: share + (n < extra) for n, m in enumerate(order)}
    kept = {v: m for m in mechanics for v in held[m][: quota[m]]}
    places = [m for m in sorted(mechanics) for _ in range(quota[m] - min(quota[m], len(held[m])))]
    movers = sorted(v for v in vehicles if v not in kept)
    new = dict(zip(movers, places, strict=True)) | kept
    return {(v, old, new[v], v not in kept) for v, old in vehicles.items()}


@pytest.mark.parametrize(
    "owned, mechanics",
    [([1] * 9 + [2, None, 77], [1, 2, 3, 4, 5]), ([None] * 3, [5, 6, 7, 8]), ([], [1]), ([3, 3, 2], [3])],
)
def test_vehicles_are_shared(spark, owned, mechanics):
    vehicles = dict(enumerate(owned))
    staff = spark.createDataFrame([(m,) for m in mechanics], "mechanic_id bigint")
    df = spark.createDataFrame(list(vehicles.items()), "vehicle_id bigint, mechanic_id bigint")
    got = assignment.rebalance_mechanics(df, staff)
    assert {tuple(r) for r in got.collect()} == shared(vehicles, mechanics)
    again = assignment.rebalance_mechanics(got.select("vehicle_id", "mechanic_id"), staff)
    assert again.where("moved").isEmpty() and again.count() == len(vehicles)


def test_sharing_needs_mechanics(spark):
    none = spark.createDataFrame([], "vehicle_id bigint, mechanic_id bigint")
    with pytest.raises(ValueError, match="no mechanics"):
        assignment.rebalance_mechanics(none, none)


def test_rebalance_job(spark, root):
    vehicles = {r.vehicle_id: r.mechanic_id for r in read_table(spark, root, "vehicles").collect()}
    mechanics = [r.mechanic_id for r in read_table(spark, root, "mechanics").collect()]
    got = jobs.rebalance_mechanics(spark, root).collect()
    assert len(got) == len(vehicles) and {tuple(r) for r in got} == shared(vehicles, mechanics)


def test_broken_links_job(spark, root):
    t = {
        n: read_table(spark, root, n).collect()
        for n in ("vehicles", "vehicle_models", "mechanics", "sale_records", "product_dim", "category_dim")
    }
    stored = fleet.owner_records(cells.current_table(read_table(spark, root, "cell_versions")))
    refs = {
        "vehicle_model": ([v.model_id for v in t["vehicles"]], t["vehicle_models"]),
        "vehicle_mechanic": ([v.mechanic_id for v in t["vehicles"]], t["mechanics"]),
        "vehicle_owner": ([o for v in t["vehicles"] for o in (v.owners or {}).values()], stored.collect()),
        "sale_product": ([s.product_id for s in t["sale_records"]], t["product_dim"]),
        "product_category": ([p.category_id for p in t["product_dim"]], t["category_dim"]),
    }
    want = {
        (link, str(i), n)
        for link, (ids, target) in refs.items()
        for i, n in Counter(ids).items()
        if i is not None and i not in {row[0] for row in target}
    }
    got = jobs.broken_links(spark, root).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want and want


def test_links_compare_ids_exactly(spark):
    table = spark.createDataFrame([("a",), ("A",), ("a ",), ("",), (None,), ("",)], "ref string")
    target = spark.createDataFrame([("a",), (None,)], "id string")
    got = {tuple(r) for r in links.broken_links({"x": (table, "ref", target)}).collect()}
    assert got == {("x", "A", 1), ("x", "a ", 1), ("x", "", 2)}


def test_forget_owners_job(spark, root):
    versions = {tuple(r) for r in read_table(spark, root, "cell_versions").collect()}
    vehicles = {r.vehicle_id: r.owners for r in read_table(spark, root, "vehicles").collect()}
    asked = {
        c.row_key for c in read_table(spark, root, "cell_changes").collect()
        if (c.table_name, c.op, c.family, c.qualifier) == ("owners", "delete", None, None)
    }
    removed = Counter(v[1] for v in versions if v[0] == "owners")
    held = Counter(o for owners in vehicles.values() for o in set((owners or {}).values()))
    tables = [f"{kind}_{uuid.uuid4().hex[:8]}" for kind in ("store", "vehicles")]
    got = {tuple(r) for r in jobs.forget_owners(spark, root, *tables).collect()}
    assert got == {(o, removed[o], held[o]) for o in asked} and asked

    store, left = map(spark.table, tables)
    assert {tuple(r) for r in store.collect()} == {
        v for v in versions if v[0] != "owners" or v[1] not in asked
    }
    assert left.columns == SCHEMAS["vehicles"].names
    assert {r.vehicle_id: r.owners for r in left.collect()} == {
        v: owners and {n: None if o in asked else o for n, o in owners.items()}
        for v, owners in vehicles.items()
    }
    owners = erasure.erasure_requests(read_table(spark, root, "cell_changes"))
    again = erasure.forget_owners(store, left, owners).receipts.collect()
    assert {tuple(r) for r in again} == {(o, 0, 0) for o in asked}


def test_daily_charts_job(spark, root):
    lines = jobs.logs.parse_listen_lines(read_table(spark, root, "listen_log")).where("is_valid")
    days: dict = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in lines.withColumn("day", jobs.listens.log_day().try_cast("date")).where("day is not null").collect():
        plays = days[r.day][r.track_id, r.user_id]
        plays[0] += r.local_plays + r.radio_plays
        plays[1] += r.skips
    want, best, seen, before = set(), {}, Counter(), (None, {})
    for day in sorted(days):
        tracks: dict = defaultdict(lambda: [0, 0])
        for (track, _), (heard, skips) in days[day].items():
            tracks[track][0] += heard > 0
            tracks[track][1] += heard - skips
        chart = sorted((t for t in tracks if tracks[t][0]), key=lambda t: (-tracks[t][0], -tracks[t][1], t))
        ranks = {t: n for n, t in enumerate(chart, start=1)}
        last = before[1] if before[0] and (day - before[0]).days == 1 else {}
        for t, rank in ranks.items():
            best[t] = min(rank, best.get(t, rank))
            seen[t] += 1
            want.add((day, rank, t, *tracks[t], last.get(t), best[t], seen[t]))
        before = (day, ranks)
    got = jobs.daily_chart_moves(spark, root).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want and want


def test_daily_charts_deal_plays_by_volume(spark, root, monkeypatch):
    want, dealt = set(jobs.daily_chart_moves(spark, root).collect()), []
    moves = jobs.listens.daily_chart_moves

    def spy(plays, partitions):
        dealt.append(partitions)
        return moves(plays, partitions)

    monkeypatch.setattr(jobs.listens, "daily_chart_moves", spy)
    monkeypatch.setattr(jobs, "PLAYS_PER_TASK", 700)
    assert set(jobs.daily_chart_moves(spark, root).collect()) == want
    assert dealt == [1 + read_table(spark, root, "listen_log").count() // 700] and dealt[0] > 1
