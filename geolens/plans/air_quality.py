"""What the surroundings of a sensor say about its air: models, correlations and clusters.

All take the long result table (one row per place, map category and radius, absent ones
being 0) and the observed PM2.5 level of sensors. Models work on the logarithm of one plus
a value, which makes counts, lengths and areas comparable. Only the list of categories and
the coefficients of a model pass through the driver; curation keeps that list short.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolens import schemas
from geolens.plans.reports import CATEGORY

#: Groups of sensors. The readings of one group never enter the model that judges it.
FOLDS = 5
#: Weight of the penalty on coefficients. Neighbouring categories and radii say nearly the same, so it is strong.
PENALTY = 0.3
#: Annual mean of PM2.5 in µg/m³ above which air counts as polluted.
LEGAL_LIMIT = 12.0


def category_places(result: DataFrame) -> DataFrame:
    """Each map category and radius of the result with its place in a feature vector."""
    found = sorted(tuple(r) for r in result.select(*CATEGORY).distinct().collect())
    schema = ", ".join(f"{c} {schemas.RESULT[c].dataType.simpleString()}" for c in CATEGORY) + ", place int"
    return result.sparkSession.createDataFrame([(*c, place) for place, c in enumerate(found)], schema)


def context_vectors(result: DataFrame, ids: DataFrame, places: DataFrame) -> DataFrame:
    """Adds to rows with a sensor_id the array `context`: the scaled value of each category, 0 where there is none."""
    width = places.count()

    @F.arrow_udf("array<double>")
    def filled(cells: pa.Array) -> pa.Array:
        out = np.zeros((len(cells), max(1, width)))
        held = cells.flatten()
        out[pa.compute.list_parent_indices(cells).to_numpy(), held.field("place").to_numpy()] = held.field("scaled").to_numpy()
        return pa.array(list(out), pa.list_(pa.float64()))

    scaled = F.log1p(F.greatest("value", F.lit(0.0))).alias("scaled")
    cells = result.join(places, CATEGORY).groupBy("sensor_id").agg(F.collect_list(F.struct("place", scaled)).alias("cells"))
    none = F.array().cast("array<struct<place:int,scaled:double>>")
    return ids.join(cells, "sensor_id", "left").select(*ids.columns, filled(F.coalesce("cells", none)).alias("context"))


def fold() -> Column:
    """The group of a sensor; it depends on nothing but the id."""
    return F.pmod(F.xxhash64("sensor_id"), F.lit(FOLDS))


def level_model(rows: DataFrame):
    """A linear model of observed_pm25 by context."""
    fitted = LinearRegression(featuresCol="features", labelCol="observed_pm25", predictionCol="level", regParam=PENALTY)
    return fitted.fit(rows.withColumn("features", array_to_vector("context")))


def with_level(model, rows: DataFrame) -> DataFrame:
    """Adds predicted_pm25, never below 0."""
    judged = model.transform(rows.withColumn("features", array_to_vector("context")))
    return judged.withColumn("predicted_pm25", F.greatest("level", F.lit(0.0))).drop("features", "level")


def by_folds(rows: DataFrame, judge, without: Column, name: str) -> DataFrame:
    """Adds column `name` to each sensor, by a judge (training rows, rows) that saw only the other groups.

    `without` is the answer where no other group has a sensor to learn from.
    """
    rows = rows.withColumn("fold", fold())
    held = [r.fold for r in rows.select("fold").distinct().orderBy("fold").collect()]
    if len(held) < 2:
        return rows.withColumn(name, without).drop("fold")
    parts = [judge(rows.where(F.col("fold") != k), rows.where(F.col("fold") == k)) for k in held]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.drop("fold")


def predicted_levels(rows: DataFrame) -> DataFrame:
    """Adds predicted_pm25 to sensors with context and observed_pm25, from the readings of others."""
    return by_folds(rows, lambda known, asked: with_level(level_model(known), asked), F.lit(0.0), "predicted_pm25")


def above_limit(limit: float = LEGAL_LIMIT) -> Column:
    return F.col("observed_pm25") > limit + 1e-6


def polluted_chances(rows: DataFrame, limit: float = LEGAL_LIMIT) -> DataFrame:
    """Adds p_above, the chance that a sensor's level is above the limit, from the readings of others."""

    def judge(known: DataFrame, asked: DataFrame) -> DataFrame:
        seen = known.agg(F.avg(above_limit(limit).cast("double")).alias("share")).first().share
        if seen in (0.0, 1.0):
            return asked.withColumn("p_above", F.lit(seen))
        known = known.select(above_limit(limit).cast("double").alias("label"), array_to_vector("context").alias("features"))
        model = LogisticRegression(regParam=PENALTY / 10, probabilityCol="chance").fit(known)
        judged = model.transform(asked.withColumn("features", array_to_vector("context")))
        return judged.withColumn("p_above", vector_to_array("chance")[1]).select(*asked.columns, "p_above")

    return by_folds(rows, judge, F.lit(0.5), "p_above")


def constant(low: Column, high: Column) -> Column:
    """Whether all values between the two are the same but for rounding."""
    return high - low <= 1e-6 * F.greatest(F.abs(low), F.abs(high))


def level_correlations(result: DataFrame, levels: DataFrame) -> DataFrame:
    """Pearson's correlation of each category's value with observed_pm25, over all sensors with a level.

    Sensors without a category count with 0 but have no rows. The moments of those that have
    one are put together with those of the others, whose value never varies.
    """
    whole = levels.agg(
        F.count("*").alias("n"),
        F.avg("observed_pm25").alias("mean"),
        F.var_pop("observed_pm25").alias("spread"),
        constant(F.min("observed_pm25"), F.max("observed_pm25")).alias("flat"),
    ).first()
    value, level = F.col("value"), F.col("observed_pm25")
    held = result.join(levels.select("sensor_id", "observed_pm25"), "sensor_id").groupBy(*CATEGORY).agg(
        F.count("*").alias("n_sensors"),
        F.avg(value).alias("x"),
        F.avg(level).alias("y"),
        F.var_pop(value).alias("xx"),
        F.covar_pop(value, level).alias("xy"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    n, total = F.col("n_sensors"), F.lit(whole.n)
    squares = n * F.col("xx") + F.col("x") * F.col("x") * n * (total - n) / total
    products = n * F.col("xy") + n * F.col("x") * (F.col("y") - F.lit(whole.mean))
    low, high = (F.when(n < total, f(c, F.lit(0.0))).otherwise(F.col(c)) for f, c in ((F.least, "low"), (F.greatest, "high")))
    defined = ~constant(low, high) & ~F.lit(whole.flat)
    return held.select(*CATEGORY, "n_sensors", F.when(defined, products / F.sqrt(squares * total * F.lit(whole.spread))).alias("correlation"))


def cluster_separation(rows: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Clusters sensors by context alone and tells how much of the spread of observed_pm25 lies between clusters."""
    vectors = rows.withColumn("features", array_to_vector("context"))
    grouped = KMeans(k=k, seed=seed, predictionCol="cluster").fit(vectors).transform(vectors).select("sensor_id", "observed_pm25", "cluster")
    sums = grouped.groupBy("cluster").agg(F.count("*").alias("n"), F.avg("observed_pm25").alias("cluster_pm25"), F.var_pop("observed_pm25").alias("within"))
    whole = grouped.agg(F.var_pop("observed_pm25").alias("spread"), F.count("*").alias("total"), F.min("observed_pm25").alias("low"), F.max("observed_pm25").alias("high"))
    within = sums.agg(F.sum(F.col("n") * F.col("within")).alias("within")).crossJoin(whole)
    share = within.select(F.when(F.col("high") > F.col("low"), 1 - F.col("within") / (F.col("total") * F.col("spread"))).alias("separation"))
    clusters = sums.select("cluster", "cluster_pm25").crossJoin(share)
    return grouped.join(clusters, "cluster").select("sensor_id", "observed_pm25", "cluster", "cluster_pm25", "separation")
