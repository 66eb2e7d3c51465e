"""Readings, models of air quality and nearest features, against plain versions. Values are made up for the tests unless a test reads the given tables."""

import datetime
import math
import random

import duckdb
import numpy as np
import pytest

from geolens import schemas
from geolens.functions import geodesy
from geolens.operators import readings as rd
from geolens.plans import features
from geolens.plans import air_quality as air
from geolens.sources.workspace import Workspace

CATEGORIES = [("point", "highway", "crossing"), ("line", "highway", "residential"), ("polygon", "landuse", "forest")]


# ---------------------------------------------------------------- readings


def test_first_reason_counts_and_days_follow_no_time_zone(spark):
    at = datetime.datetime(2022, 1, 3, 23, 59, 59)
    rows = [(1, at, None), (9, at, float("nan")), (9, at, -1.0), (1, at, 1000.1), (9, at, 5.0), (1, at, 0.0), (1, at, 0.0), (1, at, 1000.0)]
    readings = spark.createDataFrame(rows, schemas.SENSOR_READINGS)
    sensors = spark.createDataFrame([(1,), (1,)], "sensor_id long")
    reasons = [r.reason for r in rd.with_reason(readings, [sensors]).collect()]
    assert sorted(map(str, reasons)) == sorted(["missing"] * 2 + ["out_of_range"] * 2 + ["unknown_sensor"] + ["None"] * 3)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = [tuple(r) for r in rd.daily_means(rd.kept_readings(readings, [sensors])).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [(1, datetime.date(2022, 1, 3), 2, 500.0)]


# ---------------------------------------------------------------- models


def made_up_air(spark, n=400, seed=3):
    """Surroundings of n sensors, some of them empty, and levels that follow two of the categories."""
    draw = random.Random(seed)
    result, levels = [], []
    for i in range(n):
        town = draw.random() ** 2
        values = {c: draw.randint(0, int(200 * town) + 1) * (1.0 if c[0] == "point" else 37.5) for c in CATEGORIES}
        result += [(i, *c, r, v * r / 1000) for c, v in values.items() for r in (500, 1000) if v]
        levels.append((i, 10, 4 + 2.0 * math.log1p(values[CATEGORIES[0]]) + draw.gauss(0, 1)))
    return spark.createDataFrame(result, schemas.RESULT), spark.createDataFrame(levels, "sensor_id long, n_readings long, observed_pm25 double")


def test_a_prediction_never_uses_the_sensors_own_readings(spark):
    result, levels = made_up_air(spark)
    rows = Workspace(spark).replace_table(air.context_vectors(result, levels, air.category_places(result)), "made_up_context")
    got = {r.sensor_id: r for r in air.predicted_levels(rows).collect()}
    observed = np.array([r.observed_pm25 for r in got.values()])
    predicted = np.array([r.predicted_pm25 for r in got.values()])
    assert len(got) == 400 and np.isfinite(predicted).all()
    assert ((predicted - observed) ** 2).sum() <= 0.5 * ((observed - observed.mean()) ** 2).sum()
    chances = {r.sensor_id: r.p_above for r in air.polluted_chances(rows).collect()}
    for changed in (17,):
        other = rows.selectExpr("sensor_id", "n_readings", f"IF(sensor_id = {changed}, 900D, observed_pm25) AS observed_pm25", "context")
        asked = air.predicted_levels(other).where(f"sensor_id = {changed}").first()
        assert asked.predicted_pm25 == pytest.approx(got[changed].predicted_pm25, rel=1e-9)
        assert air.polluted_chances(other).where(f"sensor_id = {changed}").first().p_above == pytest.approx(chances[changed], rel=1e-9)


def test_few_sensors_still_get_a_prediction(spark):
    result, levels = made_up_air(spark, n=3)
    places = air.category_places(result)
    for few in (levels, levels.limit(1), levels.limit(0)):
        rows = air.context_vectors(result, few, places)
        assert all(np.isfinite(r.predicted_pm25) for r in air.predicted_levels(rows).collect())
        assert all(0 <= r.p_above <= 1 for r in air.polluted_chances(rows).collect())


def test_correlation_equals_a_dense_calculation(spark):
    result, levels = made_up_air(spark)
    # One category has the same value around every sensor but for rounding.
    flat = spark.createDataFrame([(i, "polygon", "natural", "bay", 100, 31214.45 + i * 1e-9) for i in range(400)], schemas.RESULT)
    got = {tuple(r)[:4]: (r.n_sensors, r.correlation) for r in air.level_correlations(result.unionByName(flat), levels).collect()}
    level = np.array([r.observed_pm25 for r in levels.orderBy("sensor_id").collect()])
    dense = {}
    for r in result.collect():
        dense.setdefault(tuple(r)[1:5], np.zeros(400))[r.sensor_id] = r.value
    assert got.pop(("polygon", "natural", "bay", 100)) == (400, None)
    assert got.keys() == dense.keys()
    for key, values in dense.items():
        assert got[key][0] == np.count_nonzero(values)
        assert got[key][1] == pytest.approx(np.corrcoef(values, level)[0, 1], abs=1e-6)


def test_separation_counts_all_sensors(spark):
    result, levels = made_up_air(spark)
    levels = levels.unionByName(levels.selectExpr("sensor_id + 1000", "n_readings", "observed_pm25").toDF(*levels.columns).limit(5))
    rows = air.cluster_separation(air.context_vectors(result, levels, air.category_places(result))).toPandas()
    assert len(rows) == 405 and rows.separation.nunique() == 1
    assert rows[rows.sensor_id >= 1000].cluster.nunique() == 1
    means = rows.groupby("cluster").observed_pm25.transform("mean")
    assert np.allclose(means, rows.cluster_pm25)
    within, whole = ((rows.observed_pm25 - m) ** 2 for m in (means, rows.observed_pm25.mean()))
    assert rows.separation[0] == pytest.approx(1 - within.sum() / whole.sum()) and rows.separation[0] > 0.2


# ---------------------------------------------------------------- nearest features


def inside(lon, lat, rings):
    """Whether the rings wind around the place an odd number of times."""
    angles = [np.unwrap(np.arctan2(ring[:, 1] - lat, ring[:, 0] - lon)) for ring in rings]
    return sum(abs(round((a[-1] - a[0]) / (2 * np.pi))) for a in angles) % 2 == 1


def plain_distance(lon, lat, features, area):
    """Distance to each edge of all features by repeated thirds."""
    if area and any(inside(lon, lat, rings) for rings in features):
        return 0.0
    rings = [ring for rings in features for ring in rings]
    a = np.vstack([ring[:-1] if len(ring) > 1 else ring for ring in rings])
    b = np.vstack([ring[1:] if len(ring) > 1 else ring for ring in rings])
    low, high = np.zeros(len(a)), np.ones(len(a))
    at = lambda t: geodesy.inverse(np.full(len(a), lon), np.full(len(a), lat), *(a + t[:, None] * (b - a)).T)
    for _ in range(45):
        one, two = low + (high - low) / 3, high - (high - low) / 3
        nearer = at(one) < at(two)
        low, high = np.where(nearer, low, one), np.where(nearer, two, high)
    return at((low + high) / 2).min()


CATEGORY_COLUMNS = ["geom_type", "geo_feature", "feature_type"]
