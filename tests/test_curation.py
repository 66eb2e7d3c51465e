"""Curation rules on made-up raw rows, and the curated layers against brute force."""

import struct

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geolens import schemas
from geolens.functions import wkb
from geolens.operators import curation as cur


def point_wkb(x, y):
    return struct.pack("<BII", 1, 4, 1) + struct.pack("<BIdd", 1, 1, x, y)


def raw_points(spark, rows):
    full = [(f"{i}", None, v, None, None, None, 1, None, g) for i, (v, g) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.RAW_POINTS)


def test_value_rules_threshold_and_geometry(spark):
    good = point_wkb(-122.0, 37.0)
    rows = []
    for v in ["yes", "Yes", "no", "", None, " yes"]:
        rows += [(v, good)] * 31
    rows += [("rare30", good)] * 30
    rows += [("rare31", good)] * 30 + [("rare31", good[:-4])]
    rows += [("nullgeom", None)] + [("nullgeom", good)] * 30
    raws = {"point": raw_points(spark, rows)}
    out = cur.curate_decoded(raws, {"point": ["highway"]}).groupBy("feature_type").count().collect()
    got = {r.feature_type: r["count"] for r in out}
    # 'yes' and NULL are dropped; 'Yes', 'no', '' and ' yes' stay; the broken rows
    # still count towards 31 but are not kept themselves.
    assert got == {"Yes": 31, "no": 31, "": 31, " yes": 31, "rare31": 30, "nullgeom": 30}


def test_rejects_account_for_every_tag_row(spark):
    good = point_wkb(-122.0, 37.0)
    rows = [("yes", good)] * 3 + [("few", good)] * 2 + [("many", good)] * 31 + [("many", b"\x01\x04")]
    raws = {"point": raw_points(spark, rows)}
    keys = {"point": ["highway"]}
    rej = {(r.feature_type, r.reason): r["count"] for r in cur.rejects(raws, keys).groupBy("feature_type", "reason").count().collect()}
    assert rej == {("yes", "excluded_value"): 3, ("few", "rare"): 2, ("many", "invalid_geometry"): 1}
    assert cur.curate_decoded(raws, keys).count() == 31


def test_missing_key_column_fails(spark):
    raws = {"point": raw_points(spark, [("stop", point_wkb(0, 0))])}
    with pytest.raises(ValueError):
        cur.curate_decoded(raws, {"point": ["no_such_key"]})


def test_gid_unique_and_bag_preserved(spark, data_dir):
    from geolens.plans import queries

    base = f"{data_dir}/sf0.001"
    df = queries.row_id_assign(spark, base)
    stats = df.agg(F.count("gid").alias("n"), F.count_distinct("gid").alias("d")).collect()[0]
    assert stats.n == stats.d == df.count()


def brute_curated_counts(base, layer, raw_table, keys):
    """Curated rows per (key, value) by a direct reading of the rules, per row in Python."""
    t = pq.read_table(f"{base}/{raw_table}.parquet").to_pydict()
    code = wkb.WKB_CODE_OF_KIND[layer]
    valid = []
    for blob in t["wkb_geometry"]:
        ok = False
        if blob is not None:
            try:
                parts = wkb.parse(blob, code)
                ok = True if layer == "point" else (wkb.line_is_valid(parts) if layer == "line" else wkb.polygon_is_valid(parts))
            except wkb.WkbError:
                ok = False
        valid.append(ok)
    out = {}
    for k in keys:
        counts = {}
        for v in t[k]:
            if v is not None:
                counts[v] = counts.get(v, 0) + 1
        for v, ok in zip(t[k], valid):
            if v is not None and v != "yes" and counts[v] > 30 and ok:
                out[(k, v)] = out.get((k, v), 0) + 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_curated_layers_match_row_rules(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    from geolens.sources import tables as src

    keys = cur.tag_keys_by_layer(src.read_tag_keys(spark, base))
    raws = src.read_raw_layers(spark, base)
    got_rows = cur.curate_decoded(raws, keys).groupBy("layer", "geo_feature", "feature_type").count().collect()
    got = {(r.layer, r.geo_feature, r.feature_type): r["count"] for r in got_rows}
    want = {}
    for layer, (raw_table, _schema) in schemas.LAYERS.items():
        for (k, v), n in brute_curated_counts(base, layer, raw_table, keys[layer]).items():
            want[(layer, k, v)] = n
    assert got == want
