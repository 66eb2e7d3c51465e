"""Uniform shuffle into shards of exact sizes.

Rows first fall into blocks by a hash. A random matrix says how many rows of each
block go to each shard: rows of the matrix add up to the blocks, columns to shard
sizes that differ by one row at most, and it is drawn from the multivariate
hypergeometric law, the law of a uniform shuffle. Each block permutes its rows and
deals them out by its row of the matrix. Then each shard permutes what it received.

Both permutations run in groups of bounded size, so no task ever holds a shard. Only
one count per block reaches the driver. A row depends on its key, the seed and the
counts alone, so a task that runs again deals it out alike. Null keys and repeated
rows are dealt like others. An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a block or a part of a shard holds on average.
GROUP_ROWS = 100_000


def communication_matrix(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows of each block go to each shard."""
    total, draw = sum(blocks), np.random.default_rng(seed)
    left = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    out = np.zeros((len(blocks), shards), np.int64)
    for b, n in enumerate(blocks):
        out[b] = draw.multivariate_hypergeometric(left, n, method="marginals")
        left -= out[b]
    return out


def with_shards(df: DataFrame, key: str, shards: int, seed: int = 0, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add shard (from 0) and slot (from 0, without gaps in its shard) to each row."""
    spark = df.sparkSession
    rest = [c for c in df.columns if c not in ("shard", "slot")]
    total = df.count()
    n_blocks = max(1, math.ceil(total / group_rows))
    n_parts = max(1, math.ceil(total / shards / group_rows))

    def chance(salt: int):
        return F.xxhash64(F.lit(seed), F.lit(salt), F.col(key))

    # Rows that share a key are told apart by their other columns.
    ties = [F.xxhash64(*[F.col(f"`{c}`") for c in rest])]
    dealt = df.select(*[F.col(f"`{c}`") for c in rest], F.pmod(chance(1), F.lit(n_blocks)).alias("_block"))
    counts = {r["_block"]: r["count"] for r in dealt.groupBy("_block").count().collect()}
    blocks = sorted(counts)
    matrix = communication_matrix([counts[b] for b in blocks], shards, seed)
    ends = np.cumsum(matrix, axis=1)
    bounds = spark.createDataFrame([(int(b), ends[k].tolist()) for k, b in enumerate(blocks)], "_block long, _ends array<long>")

    permuted = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy("_block").orderBy(chance(2), *ties)))
    sent = permuted.join(bounds, "_block").withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_rank"))))
    sent = sent.withColumn("_part", F.pmod(chance(3), F.lit(n_parts))).drop("_block", "_rank", "_ends")

    within = Window.partitionBy("shard", "_part").orderBy(chance(4), *ties)
    placed = sent.withColumn("_place", F.row_number().over(within))
    sizes = sent.groupBy("shard", "_part").count()
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    result = placed.join(starts, ["shard", "_part"])
    return result.select(*[F.col(f"`{c}`") for c in rest], "shard", (F.col("_start") + F.col("_place") - 1).alias("slot"))
