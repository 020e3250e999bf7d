"""Laws the jobs must obey, checked on the shared tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import feed, listens, records, sales, store
from quarry.plans import jobs
from quarry.sources import cells, logs
from quarry.sources.tables import read_table
from tests.compare import as_multiset, diff


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_records_round_trip_through_cells(spark, root):
    current = cells.current_table(read_table(spark, root, "cell_versions"))
    recs, _ = records.student_records(current)
    encoded = records.student_cells(recs).withColumn("table_name", F.lit("students"))
    back, rejects = records.student_records(encoded)
    assert rejects.count() == 0
    assert as_multiset(back.collect()) == as_multiset(recs.collect())


def test_as_of_latest_version_equals_latest(spark, root):
    versions = read_table(spark, root, "cell_versions")
    top = versions.agg(F.max("version")).first()[0]
    assert as_multiset(cells.latest_cells(versions, as_of=top).collect()) == as_multiset(
        cells.latest_cells(versions).collect()
    )


def test_replace_load_is_idempotent_and_accumulate_doubles(spark, root):
    stored = listens.stored_listens(cells.current_table(read_table(spark, root, "cell_versions")))
    loaded = listens.merge_listens(logs.valid_listens(read_table(spark, root, "listen_log")))
    once = listens.load_listens_replace(stored, loaded)
    twice = listens.load_listens_replace(once.withColumn("row_key", F.concat("user_id", "track_id")), loaded)
    assert as_multiset(once.collect()) == as_multiset(twice.collect())
    acc1 = listens.load_listens_accumulate(stored, loaded)
    acc2 = listens.load_listens_accumulate(
        acc1.withColumn("row_key", F.concat("user_id", "track_id")), loaded
    )
    doubled = acc1.join(loaded, listens.PAIR, "left_semi")
    got = {(r.user_id, r.track_id): r.local_plays for r in acc2.join(loaded, listens.PAIR, "left_semi").collect()}
    base = {(r.user_id, r.track_id): r.local_plays for r in doubled.collect()}
    add = {(r.user_id, r.track_id): r.local_plays for r in loaded.collect()}
    assert all(got[k] == base[k] + add[k] for k in got)


def test_merged_totals_equal_line_totals(spark, root):
    plays = logs.valid_listens(read_table(spark, root, "listen_log"))
    merged = listens.merge_listens(plays)
    cols = ["local_plays", "radio_plays", "skips"]
    a = plays.agg(*[F.sum(c) for c in cols]).first()
    b = merged.agg(*[F.sum(c) for c in cols]).first()
    assert tuple(a) == tuple(b)


def test_yearly_revenue_agrees_with_single_year(spark, root):
    valid = logs.valid_sales(read_table(spark, root, "shop_log"))
    by_year = {r.year: r.revenue for r in sales.revenue_by_year(valid).collect()}
    for year in ("2019", "2020"):
        single = sales.revenue_for_year(valid, int(year)).first().revenue
        assert single == by_year.get(year, 0)
    per_cat = sum(r.revenue for r in sales.revenue_by_category(valid).collect())
    assert per_cat == valid.agg(F.sum("price")).first()[0]


def test_category_counts_cover_every_sale_with_a_product(spark, root):
    s = read_table(spark, root, "sale_records")
    counts = store.sales_count_by_category(
        s, read_table(spark, root, "product_dim"), read_table(spark, root, "category_dim")
    )
    total = counts.agg(F.sum("n_sales")).first()[0] or 0
    assert total == s.where(F.col("product_id").isNotNull()).count()


def test_denormalized_counts_match_normalized_on_clean_keys(spark, root):
    s, p, c = (read_table(spark, root, t) for t in ("sale_records", "product_dim", "category_dim"))
    labelled = store.denormalize_sales(s, p, c)
    from_join = {
        r.label: r.n_sales for r in store.sales_count_denormalized(labelled).collect()
    }
    normalized = {r.category: r.n_sales for r in store.sales_count_by_category(s, p, c).collect()}
    for label, n in from_join.items():
        assert normalized[label] >= n


def test_registrations_per_year_match_single_year(spark, root):
    rows = jobs.registrations_by_year_brand(spark, root).where(F.col("first_year") == 2020)
    assert as_multiset(rows.select("brand", "n_registrations").collect()) == as_multiset(
        jobs.registrations_by_brand(spark, root, 2020).collect()
    )


def test_partitioning_never_changes_results(spark, root):
    log = read_table(spark, root, "listen_log")
    a = listens.hit_parade(listens.track_stats(listens.merge_listens(logs.valid_listens(log))))
    b = listens.hit_parade(
        listens.track_stats(listens.merge_listens(logs.valid_listens(log.repartition(23))))
    )
    assert as_multiset(a.collect()) == as_multiset(b.collect())


def test_smoothing_matches_a_sequential_fold(spark, root):
    ratios = feed.window_ratio(feed.points(feed.publications(read_table(spark, root, "feed"))))
    got = feed.smoothed_ratio(ratios).orderBy("window_start").collect()
    observed = {r.window_start: r.ratio for r in ratios.collect()}
    smoothed = None
    for row in got:
        x = observed.get(row.window_start, 3.0)
        assert row.x == x
        smoothed = x if smoothed is None else (smoothed + x) / 2
        assert row.smoothed == pytest.approx(smoothed, rel=1e-12, abs=1e-12), diff([row], [])


def test_window_starts_are_epoch_aligned(spark, root):
    tops = jobs.stream_top_hashtags_sliding(spark, root)
    bad = tops.where((F.unix_micros("window_start") % 3_000_000) != 0).count()
    assert bad == 0
