"""Jobs over the given tables, against DuckDB SQL or brute force, and their laws."""

import math

import duckdb
import numpy as np
import pandas as pd
import pytest
from geolens.plans import oracles, queries

TABLES = ["osm_points", "osm_lines", "osm_multipolygons", "sensors_main", "sensors_extra", "layer_tag_keys"]


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.sql(sql).df()


def normalise(df: pd.DataFrame) -> list:
    def cell(v):
        if isinstance(v, (list, np.ndarray)):
            return tuple(cell(x) for x in v)
        if isinstance(v, dict):
            return tuple(sorted((k, cell(x)) for k, x in v.items()))
        if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
            return None
        if hasattr(v, "asDict"):
            return tuple(sorted(v.asDict().items()))
        return v.item() if hasattr(v, "item") else v

    rows = [tuple(cell(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, folder):
    base = f"{data_dir}/{folder}"
    got = getattr(queries, name)(spark, base)
    want = duck(base, oracles.ORACLES[name])
    rows = [r.asDict(recursive=True) for r in got.collect()]
    got_df = pd.DataFrame(rows, columns=got.columns)
    assert normalise(got_df[list(want.columns)]) == normalise(want)


def test_flagship_laws(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    res = queries.geographic_features_mercator(spark, base).toPandas()
    key = ["sensor_id", "geom_type", "geo_feature", "feature_type", "buffer_size"]
    assert not res.duplicated(key).any()
    pts = res[res.geom_type == "point"].value
    assert (pts == pts.round()).all()
    wide = res.pivot_table(index=key[:4], columns="buffer_size", values="value")
    for a, b in [(100, 500), (500, 1000)]:
        both = wide[[a, b]].dropna(subset=[a])
        assert both[b].notna().all()
        assert (both[b] >= both[a] * (1 - 1e-9)).all()


def test_union_and_stream_agree_with_flagship(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    flag = queries.geographic_features_mercator(spark, base).toPandas()
    union = queries.feature_union(spark, base).toPandas()
    stream = queries.sensor_features_stream(spark, base).toPandas()
    key = ["sensor_id", "geom_type", "geo_feature", "feature_type", "buffer_size"]
    for other in (union, stream):
        m = flag.merge(other, on=key, how="outer", indicator=True)
        assert (m._merge == "both").all()
        assert np.allclose(m.value_x, m.value_y, rtol=1e-12)


def test_curation_accounting(spark, data_dir):
    base = f"{data_dir}/odd"
    counts = queries.tag_value_counts(spark, base).toPandas()
    kept = queries.curate_layers(spark, base).groupBy("layer", "geo_feature", "feature_type").count().toPandas()
    rej = queries.curation_rejects(spark, base).toPandas().groupby(["layer", "geo_feature", "feature_type"]).n_rows.sum()
    key = ["layer", "geo_feature", "feature_type"]
    m = counts.merge(kept, on=key, how="left").fillna({"count": 0})
    m = m.merge(rej.rename("rejected").reset_index(), on=key, how="left").fillna({"rejected": 0})
    assert (m["count"] + m["rejected"] == m["n_rows"]).all()


def test_geometry_report_partitions_raw_rows(spark, data_dir):
    base = f"{data_dir}/odd"
    valid = queries.valid_geometry_filter(spark, base).count()
    invalid = queries.invalid_geometry_report(spark, base)
    total = sum(duck(base, f"SELECT count(*) AS n FROM {t}").n[0] for t in TABLES[:3])
    assert valid + invalid.count() == total
    assert {r.problem for r in invalid.select("problem").distinct().collect()} <= {"null", "undecodable", "invalid"}


def test_constraint_check_has_fourteen_rows(spark, data_dir):
    out = queries.constraint_check(spark, f"{data_dir}/odd").toPandas()
    assert len(out) == 14
    lon_nulls = duck(f"{data_dir}/odd", "SELECT count(*) FILTER (WHERE lon IS NULL) AS n FROM sensors_main").n[0]
    got = out[(out.table_name == "sensors_main") & (out.rule == "lon_not_null")].violations.iloc[0]
    assert got == lon_nulls


def test_approximate_distinct_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    approx = queries.tag_value_distinct_approx(spark, base).toPandas()
    exact = queries.layer_tag_profile(spark, base).toPandas()
    m = approx.merge(exact, on=["layer", "geo_feature"])
    assert (abs(m.approx_distinct - m.n_distinct) <= 0.05 * m.n_distinct).all()


def test_reprojected_positions_need_both_coordinates(spark, data_dir):
    rows = queries.layer_reproject(spark, f"{data_dir}/odd").collect() + queries.layer_reproject(spark, f"{data_dir}/sf0.1").collect()
    assert any(r.lon is None or r.lat is None for r in rows)
    for r in rows:
        missing = r.lon is None or r.lat is None
        assert (r.x is None) == (r.y is None) == missing


def test_building_a_curation_runs_no_job(spark, data_dir):
    from geolens.operators.curation import curate_decoded

    base = f"{data_dir}/sf0.001"
    raws, keys = queries._raws(spark, base, ["line"]), {"line": queries._keys(spark, base)["line"]}
    spark.sparkContext.setJobGroup("building", "jobs that run before an action")
    rows = curate_decoded(raws, keys)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setJobGroup("", "")
    assert not jobs and rows.columns


def test_written_tag_values_keep_geometry_out_of_shuffles(spark, data_dir, tmp_path):
    from geolens.operators.curation import curate_decoded, frequent_layer_values

    base = f"{data_dir}/sf0.01"
    raws, keys = queries._raws(spark, base, ["point"]), {"point": queries._keys(spark, base)["point"]}
    frequent_layer_values(raws, keys).write.parquet(str(tmp_path / "values"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        rows = curate_decoded(raws, keys, frequent=spark.read.parquet(str(tmp_path / "values")))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    exchanges = {line.split("Exchange", 1)[1].split("(")[0].strip() for line in plan.splitlines() if "Exchange" in line}
    assert "BroadcastHashJoin" in plan and exchanges <= {"HashedRelationBroadcastMode", ""}, exchanges
    assert rows.count() == curate_decoded(raws, keys).count()
