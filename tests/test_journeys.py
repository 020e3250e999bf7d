"""Journeys against a walk through each vehicle's sorted sightings."""

from __future__ import annotations

import itertools
import random
import uuid

import pytest
from pyspark.sql import functions as F

from quarry.operators.journeys import vehicle_journeys
from quarry.plans import jobs
from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming import tracing
from quarry.streaming.micro_batch import file_stream


def expected(sightings):
    stops = set()
    for vehicle, rows in itertools.groupby(sorted(set(sightings)), key=lambda r: r[0]):
        for no, (place, stop) in enumerate(itertools.groupby(rows, key=lambda r: r[2]), start=1):
            times = [r[1] for r in stop]
            stops.add((vehicle, no, place, times[0], times[-1], len(times)))
    return stops


def same(got, sightings):
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(sightings)


def test_long_histories_are_rejoined(spark):
    """Vehicle 1 has most sightings and long stops; the sightings are made up for the test."""
    rng = random.Random(2)
    rows = [(1, t, "abc"[t // 70 % 3]) for t in range(900)] + [(2, t, "a") for t in range(300)]
    rows += [(rng.randrange(-3, 6), rng.randrange(50), rng.choice(["", "a", "é"])) for _ in range(400)]
    rng.shuffle(rows)
    same(vehicle_journeys(spark.createDataFrame(rows, "vehicle_id long, seen_at long, place string")), rows)


def test_no_sightings(spark):
    none = spark.createDataFrame([], "vehicle_id long, seen_at long, place string")
    assert vehicle_journeys(none).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_journeys_job(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = tracing.sightings(read_table(spark, root, "events")).collect()
    same(jobs.vehicle_journeys(spark, root), [tuple(r) for r in rows])


def test_tracing_goes_on_after_a_stop(spark, data_dir, scratch):
    name = f"traced_{uuid.uuid4().hex[:8]}"
    landing = f"{scratch}/{name}"
    events = read_table(spark, f"{data_dir}/sf0.001", "events")
    for part in events.randomSplit([1.0, 1.0], seed=3):
        part.repartition(2).write.mode("append").parquet(landing)
        stream = file_stream(spark, landing, SCHEMAS["events"], max_files_per_trigger=1)
        traced = tracing.trace_vehicles(stream, name, f"{landing}-checkpoint")
    rows = tracing.sightings(events)
    assert traced.count() == rows.count()
    assert traced.exceptAll(rows.select(*traced.columns)).isEmpty()
    assert traced.agg(F.min("seen_at")).first() == rows.agg(F.min("seen_at")).first()
