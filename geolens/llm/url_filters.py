"""URL filters: block and allow rules for hosts and paths, found by a sorted sweep.

Reversing a host's labels (`www.example.com` becomes `com.example.www.`) turns a rule
for a host and its subdomains into one interval of keys. URLs and rules are sorted
together. A sweep keeps the rules whose interval holds the current key on a stack;
those whose path also fits compete, and the longest wins.

Tasks hold ranges of keys with about equally many URLs. A rule goes to every range
that its interval touches, and a key with very many URLs gets several ranges. A null
URL or one without `://` has an empty host and path, which no rule fits. Of equal
rules, a block wins. Repeated rows are judged one by one, and empty tables give empty
results.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolens.llm.urls import url_host, url_path

RANGE_ROWS = 100_000
#: Keys sampled for each range, to place the ranges' bounds; they affect balance alone.
RANGE_SAMPLE = 50

_AFTER = "\U0010ffff"


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each closed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def range_bounds(keys: DataFrame, rows: int, range_rows: int) -> list[str]:
    """Keys that part the rows into ranges of about equal size; a frequent key may occur several times."""
    ranges = -(-rows // range_rows)
    if ranges < 2:
        return []
    fraction = min(1.0, ranges * RANGE_SAMPLE / rows)
    sample = sorted(r[0] for r in keys.sample(fraction=fraction, seed=1).collect())
    return [sample[k * len(sample) // ranges] for k in range(1, ranges)] if sample else []


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge sorted rows of URLs and rules; returns the URL rows with the rule that applies."""
    active: list[tuple[str, list[tuple[str, str, str]]]] = []  # host key, its rules as (path, name, verdict)
    current = None
    for batch in batches:
        parts, keys, names, paths, verdicts = (batch.column(n).to_pylist() for n in ("_range", "_key", "_rule", "_path", "_verdict"))
        taken, rules, found = [], [], []
        for row, key in enumerate(keys):
            if parts[row] != current:
                current, active = parts[row], []
            while active and not key.startswith(active[-1][0]):
                active.pop()
            if names[row] is not None:
                if not active or active[-1][0] != key:
                    active.append((key, []))
                active[-1][1].append((paths[row], names[row], verdicts[row]))
                continue
            fitting = [(len(name), len(host), verdict == "block", name, verdict) for host, own in active for path, name, verdict in own if paths[row].startswith(path)]
            best = max(fitting, default=(0, 0, False, None, None))
            taken.append(row)
            rules.append(best[3])
            found.append(best[4])
        rows = batch.column("_row").take(pa.array(taken, pa.int64()))
        yield pa.RecordBatch.from_arrays([rows, pa.array(rules, pa.string()), pa.array(found, pa.string())], names=["_row", "rule", "verdict"])


def with_url_verdicts(df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add host, path, rule (null if none fits) and verdict to each row.

    rules: columns host, path and verdict (`block` or `allow`).
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c not in ("host", "path", "rule", "verdict")]
    parts = df.select(*rest, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    keyed = parts.select(host_key(F.col("host")).alias("_key"), F.col("path").alias("_path"), F.struct("*").alias("_row"))
    bounds = range_bounds(keyed.select("_key"), df.count(), range_rows)

    @F.arrow_udf("int")
    def range_of(keys: pa.Array, chance: pa.Array) -> pa.Array:
        known: dict[str, tuple[int, int]] = {}
        names = keys.to_pylist()
        for k in set(names):
            known[k] = bisect_left(bounds, k), bisect_right(bounds, k)
        first, last = np.array([known[k] for k in names], np.int64).reshape(-1, 2).T
        return pa.array((first + chance.to_numpy() % (last - first + 1)).astype(np.int32))

    @F.arrow_udf("array<int>")
    def ranges_of(keys: pa.Array) -> pa.Array:
        return pa.array([list(range(bisect_left(bounds, k), bisect_right(bounds, k + _AFTER) + 1)) for k in keys.to_pylist()], pa.list_(pa.int32()))

    urls = keyed.select(
        range_of("_key", F.pmod(F.xxhash64("_row"), F.lit(1 << 30))).alias("_range"), "_key", F.lit(None).cast("string").alias("_rule"), "_path", F.lit(None).cast("string").alias("_verdict"), "_row"
    )
    host, path = F.col("host"), F.coalesce("path", F.lit(""))
    ruled = rules.where(host.isNotNull()).select(host_key(host).alias("_key"), F.concat(host, path).alias("_rule"), path.alias("_path"), F.col("verdict").alias("_verdict"))
    opened = ruled.select(F.explode(ranges_of("_key")).alias("_range"), "*", F.lit(None).cast(keyed.schema["_row"].dataType).alias("_row"))
    rows = urls.unionByName(opened).repartition("_range").sortWithinPartitions("_range", "_key", F.col("_rule").isNull())
    schema = f"_row {keyed.schema['_row'].dataType.simpleString()}, rule string, verdict string"
    judged = rows.mapInArrow(sweep, schema)
    return judged.select("_row.*", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
