"""Regional fleets filled in from global fleet effort by averaging over several models.

A regional fleet has one candidate model for each global fleet, a line on that
fleet's effort, and one that is its own mean. All are fitted on the same years
by built-in regression aggregates. Predictions are averaged over the models of a
95% confidence set, each weighted by how well it fits for its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators.fleet import FLEET, GLOBAL_SOURCE, aicc, confidence_set


def candidate_models(regional: DataFrame, n_global: int) -> DataFrame:
    """Every candidate model of each regional fleet with its weight.

    ``regional`` holds ``source``, ``Fleet``, ``effort`` and ``known``, the
    efforts of the global fleets in that year by name. Years in which one of
    the ``n_global`` fleets is missing are not used by any model. ``model`` is
    the global fleet's name, null for the mean.
    """
    used = regional.where(F.col("effort").isNotNull() & (F.size("known") == n_global))
    # The mean is a line on a constant.
    constant = F.struct(F.lit(None).cast("string").alias("key"), F.lit(0.0).alias("value"))
    pairs = used.select(*FLEET, F.col("effort").alias("y"), F.explode(F.concat(F.array(constant), F.map_entries("known"))).alias("x"))
    y, x = F.col("y"), F.col("x.value")
    m = pairs.groupBy(*FLEET, F.col("x.key").alias("model")).agg(
        F.count("*").alias("n"), F.avg(y).alias("mean"), F.regr_sxx(y, x).alias("sxx"), F.regr_sxy(y, x).alias("sxy"),
        F.regr_syy(y, x).alias("syy"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"))
    rss = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    # A line that leaves only rounding errors fits exactly and has no finite criterion.
    line = F.when((F.col("sxx") > 0) & (rss > 1e-13 * F.col("syy")), aicc(rss, F.col("n"), 3))
    is_mean = F.col("model").isNull()
    scored = m.select(
        *FLEET, "model", F.when(is_mean, F.col("mean")).otherwise(F.col("intercept")).alias("intercept"),
        F.when(is_mean, 0.0).otherwise(F.col("slope")).alias("slope"),
        F.when(is_mean, aicc(F.col("syy"), F.col("n"), 2)).otherwise(line).alias("aicc")).where(F.col("aicc").isNotNull())
    fleet = Window.partitionBy(*FLEET)
    support = F.exp((F.min("aicc").over(fleet) - F.col("aicc")) / 2)
    return scored.withColumn("support", support).withColumn("weight", F.col("support") / F.sum("support").over(fleet)).drop("support")


def backcast_fleets(series: DataFrame, level: float = 0.95) -> DataFrame:
    """Observed and modelled effort of every regional fleet, for its own years and those of the global fleets.

    ``series`` are cleaned fleet rows. ``modelled`` is null without a model and
    in years in which a kept model's global fleet has no effort. ``effort`` is
    the observation, else the prediction, which is not taken below 0.
    """
    efforts = series.groupBy(*FLEET, "Year").agg(F.max("effort").alias("effort"))
    is_global = F.col("source") == GLOBAL_SOURCE
    # The names and years of the global fleets are a few dozen values.
    n_global, years = efforts.where(is_global).agg(F.count_distinct("Fleet"), F.sort_array(F.collect_set("Year"))).first()
    known = efforts.where(is_global & F.col("effort").isNotNull()).groupBy("Year").agg(
        F.map_from_entries(F.collect_list(F.struct("Fleet", "effort"))).alias("known"))
    regional = efforts.where(~is_global)
    span = regional.select(*FLEET).distinct().select(*FLEET, F.explode(F.lit(years).cast("array<int>")).alias("Year"))
    rows = regional.unionByName(span, allowMissingColumns=True).groupBy(*FLEET, "Year").agg(F.max("effort").alias("effort"))
    rows = rows.join(known, "Year", "left").withColumn("known", F.coalesce("known", F.create_map().cast("map<string, double>")))
    kept = confidence_set(candidate_models(rows, n_global), level, keep_best=True).groupBy(*FLEET).agg(
        F.collect_list(F.struct("model", "intercept", "slope", "weight")).alias("models"))

    def weighted(value):
        return F.aggregate("models", F.lit(0.0), lambda total, m: total + m["weight"] * value(m))

    def prediction(m):
        return F.when(m["model"].isNull(), m["intercept"]).otherwise(
            m["intercept"] + m["slope"] * F.try_element_at("known", m["model"]))

    modelled = weighted(prediction) / weighted(lambda m: F.lit(1.0))
    return rows.join(kept, FLEET, "left").select(
        *FLEET, "Year", F.col("effort").alias("observed"),
        F.coalesce(F.size(F.col("models")), F.lit(0)).cast("long").alias("n_models"), modelled.alias("modelled"),
    ).withColumn("n_models", F.greatest("n_models", F.lit(0))).withColumn(
        "effort", F.coalesce("observed", F.when(F.col("modelled") < 0, 0.0).otherwise(F.col("modelled"))))
