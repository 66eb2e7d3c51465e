"""Neighbour checks, filled gaps and map updates, against plain versions. Values are made up for the tests unless a test reads the given tables."""

import datetime
import math
import random
from statistics import median

import pytest
from geolens.operators.curation import tag_keys_by_layer
from geolens.operators.gap_filling import filled_days
from geolens.operators.neighbours import EARTH_RADIUS_M, neighbour_deviations, neighbours, sensor_positions
from geolens.plans.features import curate_job

DAILY = "sensor_id long, day date, mean_pm25 double"
DAYS = [datetime.date(2022, 1, d) for d in range(1, 9)]


def apart_m(a, b):
    (x, y), (u, v) = ([math.radians(c) for c in p] for p in (a, b))
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1)))


def plain_neighbours(places, reach=1000.0):
    return {(a, b) for a, *p in places for b, *q in places if a != b and apart_m(p, q) <= reach}


def made_up_places():
    draw = random.Random(5)
    centres = [(-118.2, 34.0), (179.9995, 10.0), (12.0, 89.995), (0.0, 0.0)]
    places = [(i, x + draw.gauss(0, 0.01), y + draw.gauss(0, 0.004)) for i, (x, y) in enumerate(centres * 40)]
    places = [(i, x - 360 if x > 180 else x, min(y, 90.0)) for i, x, y in places]
    # One sensor stands at two places; another shares its place with a third.
    return [*places, (0, *places[3][1:]), (500, *places[8][1:])]


def test_neighbours_equal_all_pairs(spark):
    places = made_up_places()
    odd = [(900, None, 1.0), (901, float("nan"), 1.0), (902, 1.0, float("inf"))]
    sensors = spark.createDataFrame(places + odd, "sensor_id long, lon double, lat double")
    positions = sensor_positions([sensors, sensors.limit(20)])
    assert positions.count() == len(set(places))
    found = [tuple(r) for r in neighbours(positions).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_neighbours(places)


def test_no_readings_give_no_deviations(spark):
    positions = spark.createDataFrame(made_up_places(), "sensor_id long, lon double, lat double")
    assert neighbour_deviations(positions, spark.createDataFrame([], DAILY)).count() == 0


def test_estimates_ignore_the_readings_that_they_replace(spark):
    draw = random.Random(2)
    level = {s: draw.uniform(2, 40) for s in range(12)}
    rows = [(s, d, max(0.0, level[s] + i + draw.gauss(0, 1))) for s in level for i, d in enumerate(DAYS) if draw.random() < 0.6]
    sensors = spark.createDataFrame([(s,) for s in range(12)], "sensor_id long")
    fill = lambda rows: {(r.sensor_id, r.day): r for r in filled_days(spark.createDataFrame(rows, DAILY), sensors).collect()}
    first, held = fill(rows), {(s, d): v for s, d, v in rows}
    assert len(first) == 12 * (max(d for _, d in held) - min(d for _, d in held)).days + 12
    for key, r in first.items():
        assert r.observed_pm25 == held.get(key)
        assert r.filled_pm25 == held.get(key, r.estimated_pm25) and math.isfinite(r.estimated_pm25)
    assert sum((r.estimated_pm25 - r.observed_pm25) ** 2 for k, r in first.items() if k in held) < 5 * len(held)
    for changed in (0, 7, len(rows) - 1):
        sensor, day, _ = rows[changed]
        other = fill([*rows[:changed], (sensor, day, 987.654321), *rows[changed + 1 :]])
        assert other[sensor, day].estimated_pm25 == first[sensor, day].estimated_pm25


def test_lone_readings_still_give_estimates(spark):
    sensors = spark.createDataFrame([(1,), (1,), (2,)], "sensor_id long")
    fill = lambda rows: sorted(tuple(r) for r in filled_days(spark.createDataFrame(rows, DAILY), sensors).collect())
    assert fill([]) == []
    assert fill([(1, DAYS[0], 8.0)]) == [(1, DAYS[0], 8.0, 0.0, 8.0), (2, DAYS[0], None, 8.0, 8.0)]
    alone = fill([(1, DAYS[0], 8.0), (1, DAYS[2], 6.0)])
    assert [r[3] for r in alone[:3]] == [6.0, 7.0, 8.0]
