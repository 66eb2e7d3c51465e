"""Streams that stop and restart, and CSV sinks that round-trip."""

import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geolens import schemas
from geolens.operators.readings import daily_means, kept_readings
from geolens.plans import queries
from geolens.sources import files
from geolens.sources import tables as src
from geolens.sources.keyed_table import KeyedTable
from geolens.sources.workspace import Workspace
from geolens.streaming import jobs as streams

ONE_DAY = datetime.timedelta(days=1)


def split_table(src_file, out_dir, pieces):
    """Write a table as several files whose name order is its stored order."""
    t = pq.read_table(src_file)
    os.makedirs(out_dir, exist_ok=True)
    step = max(1, -(-t.num_rows // pieces))
    names = []
    for i in range(0, t.num_rows, step):
        name = f"{out_dir}/part-{i // step:04d}.parquet"
        pq.write_table(t.slice(i, step), name)
        names.append(name)
    return names


def test_sensor_stream_restart_gives_the_batch_result(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    inbox = tmp_path / "inbox"
    staged = split_table(f"{base}/sensors_main.parquet", str(tmp_path / "staged"), 4)
    curated = {lyr: queries._curated(spark, base, lyr) for lyr in schemas.LAYERS}
    ckpt = str(tmp_path / "ckpt")
    os.makedirs(inbox)
    # First run sees half of the files, then stops; the restart sees the rest.
    for name in staged[:2]:
        os.link(name, inbox / os.path.basename(name))
    s = streams.stream_table(spark, str(inbox), schemas.SENSORS)
    streams.sensor_features_stream(s, curated, streams.sensor_features_table(spark, str(tmp_path / "table")), ckpt)
    for name in staged[2:]:
        os.link(name, inbox / os.path.basename(name))
    s = streams.stream_table(spark, str(inbox), schemas.SENSORS)
    table = streams.sensor_features_table(spark, str(tmp_path / "table"))
    streams.sensor_features_stream(s, curated, table, ckpt)
    got = table.rows().toPandas()
    assert not got.duplicated(schemas.RESULT_KEY).any()
    want = queries._flagship(spark, base).toPandas()
    key = ["sensor_id", "geom_type", "geo_feature", "feature_type", "buffer_size"]
    m = want.merge(got, on=key, how="outer", indicator=True)
    assert (m._merge == "both").all()
    assert (abs(m.value_x - m.value_y) <= 1e-9 * abs(m.value_x)).all()


def test_tag_count_stream_restart(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    inbox = tmp_path / "inbox"
    staged = split_table(f"{base}/osm_points.parquet", str(tmp_path / "staged"), 3)
    os.makedirs(inbox)
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    for batch in (staged[:1], staged[1:]):
        for name in batch:
            os.link(name, inbox / os.path.basename(name))
        raw = streams.stream_table(spark, str(inbox), schemas.RAW_POINTS)
        streams.tag_value_counts_stream(raw, ["highway"], log, ckpt)
    got = {(r.feature_type, r.n_rows) for r in streams.current_tag_counts(spark, log).collect()}
    want = {(r.feature_type, r.n_rows) for r in queries.tag_value_counts(spark, base).where("layer = 'point'").collect()}
    assert got == want


def test_small_files_share_a_batch(spark, data_dir, tmp_path):
    split_table(f"{data_dir}/sf0.001/osm_points.parquet", str(tmp_path / "inbox"), 5)
    for size, batches in ((2**30, 1), (1, 5)):
        raw = streams.stream_table(spark, str(tmp_path / "inbox"), schemas.RAW_POINTS, size)
        streams.tag_value_counts_stream(raw, ["highway"], str(tmp_path / str(size) / "log"), str(tmp_path / str(size) / "ckpt"))
        assert len(os.listdir(tmp_path / str(size) / "log")) == batches
    logs = [streams.current_tag_counts(spark, str(tmp_path / str(size) / "log")) for size in (2**30, 1)]
    assert sorted(logs[0].collect()) == sorted(logs[1].collect())


def test_stream_reads_a_single_file(spark, data_dir, tmp_path):
    path = f"{data_dir}/sf0.001/osm_points.parquet"
    raw = streams.stream_table(spark, path, schemas.RAW_POINTS)
    streams.tag_value_counts_stream(raw, ["highway"], str(tmp_path / "log"), str(tmp_path / "ckpt"))
    total = streams.current_tag_counts(spark, str(tmp_path / "log")).agg(F.sum("n_rows")).first()[0]
    assert total == spark.read.parquet(path).where("highway IS NOT NULL").count()


def test_replaced_table_leaves_earlier_readers_alone(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path), database="replaced")
    first = ws.replace_table(spark.range(3), "numbers")
    second = ws.replace_table(spark.range(5), "numbers")
    assert ws.append_table(spark.range(2), "numbers").count() == 7
    assert (first.count(), second.select("id").distinct().count()) == (3, 5)


def test_csv_sink_round_trip_with_awkward_text(spark, tmp_path):
    # Made-up category names with commas, quotes and a line break.
    rows = [(1, "point", "highway", 'a,"b"', 100, 2), (2, "point", "highway", "line\nbreak", 500, 3), (3, "point", "highway", None, 1000, 1), (4, "point", "highway", "", 1000, 1), (5, "point", "highway", " padded  ", 1000, 1)]
    rows += [(6 + i, "point", "highway", text, 100, 1) for i, text in enumerate(["\\N", "\\\\N", "\\", "a\\N", "\\\"", "\\\n"])]
    schema = "sensor_id bigint, geom_type string, geo_feature string, feature_type string, buffer_size int, value bigint"
    df = spark.createDataFrame(rows, schema)
    out = files.write_features(df, str(tmp_path), "point_features", "r1", single_file=True, mode="error")
    data = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(data) == 1
    back = files.read_csv(spark, out, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(Exception):
        files.write_features(df, str(tmp_path), "point_features", "r1", mode="error")


def test_merge_raises_on_missing_layer(spark, tmp_path):
    df = spark.createDataFrame([(1, "point", "highway", "stop", 100, 1.0)], schemas.RESULT)
    files.write_features(df, str(tmp_path), "point_features", "r9")
    with pytest.raises(FileNotFoundError):
        files.merge_results(spark, str(tmp_path), "r9", ["point_features", "line_features"])


def test_merge_takes_exactly_the_named_run(spark, tmp_path):
    for run, sensor in (("1", 1), ("12", 2)):
        files.write_features(spark.createDataFrame([(sensor, "point", "highway", "stop", 100, 1.0)], schemas.RESULT), str(tmp_path), "point_features", run)
    assert [r.sensor_id for r in files.merge_results(spark, str(tmp_path), "1", ["point_features"]).collect()] == [1]
    with pytest.raises(FileNotFoundError):
        files.merge_results(spark, str(tmp_path), "2", ["point_features"])


def test_layer_name_checked_before_reading(spark):
    with pytest.raises(ValueError):
        queries._layer_run(spark, "/nonexistent", "road_features")


def test_sensor_csv_scan_reads_several_paths(spark, data_dir, tmp_path):
    rows = src.read_sensors(spark, f"{data_dir}/odd").select("sensor_id", "lon", "lat")
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    files.write_csv(rows.where(F.col("sensor_id") % 2 == 0), a)
    files.write_csv(rows.where((F.col("sensor_id") % 2 != 0) | F.col("sensor_id").isNull()), b)
    back = files.read_sensor_csv(spark, [a, b])
    assert sorted(back.collect(), key=str) == sorted(rows.collect(), key=str)


def test_a_repeated_update_replaces_itself(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), streams.DAYS, by="sensor_id", buckets=3)
    day = datetime.date(2022, 1, 1)
    rows = lambda *ids: spark.createDataFrame([(i, day, 1, 2.0) for i in ids], streams.DAYS)
    add = lambda old, new: old.unionByName(new).groupBy("sensor_id", "day").agg(F.sum("n_readings").alias("n_readings"), F.sum("total").alias("total"))
    for number, ids in enumerate([(1, 2, 3), (1, 4), (1, 9), (2, 1)]):
        table.update(number, rows(*ids), add)
    again = KeyedTable(spark, str(tmp_path / "t"), streams.DAYS, by="sensor_id", buckets=3)
    again.update(3, rows(2, 1), add)
    assert {r.sensor_id: r.n_readings for r in again.rows().collect()} == {1: 4, 2: 2, 3: 1, 4: 1, 9: 1}
    again.update(4, rows(1, 2, 3, 4, 9), lambda old, new: old.limit(0))
    assert again.rows().count() == 0


def plain_episodes(means, limit=15):
    """Episodes of {(sensor, day): mean} by walking through the days."""
    out = set()
    bad = {k for k, mean in means.items() if mean > limit + 1e-6}
    for sensor, day in bad:
        if (sensor, day - ONE_DAY) not in bad:
            last = day
            while (sensor, last + ONE_DAY) in bad:
                last += ONE_DAY
            n = (last - day).days + 1
            out.add((sensor, day, last, n, round(max(means[sensor, day + k * ONE_DAY] for k in range(n)), 9)))
    return out


def test_episode_stream_restart_equals_the_whole_table(spark, data_dir, tmp_path):
    base = f"{data_dir}/odd"
    inbox = tmp_path / "inbox"
    staged = split_table(f"{base}/sensor_readings.parquet", str(tmp_path / "staged"), 4)
    os.makedirs(inbox)
    lists = [src.read_sensors(spark, base, name) for name in ("sensors_main", "sensors_extra")]
    for batch in (staged[2:], staged[:2]):
        for name in batch:
            os.link(name, inbox / os.path.basename(name))
        readings = streams.stream_table(spark, str(inbox), schemas.SENSOR_READINGS)
        days, found = (KeyedTable(spark, str(tmp_path / name), schema, by="sensor_id") for name, schema in (("days", streams.DAYS), ("found", streams.EPISODES)))
        streams.pollution_episodes_stream(readings, lists, days, found, str(tmp_path / "ckpt"))
    means = {(r.sensor_id, r.day): r.mean_pm25 for r in daily_means(kept_readings(src.read_readings(spark, base), lists)).collect()}
    got = [(*tuple(r)[:4], round(r.peak_pm25, 9)) for r in found.rows().collect()]
    assert len(got) == len(set(got)) and set(got) == plain_episodes(means)
