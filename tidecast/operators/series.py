"""Annual series per region: driver choice, peak year, training years, baselines, outliers.

Series are reduced tables (one row per region and year, at most a few hundred
years per region), produced by aggregating the facts first. Windows here are
partitioned by region, so each window partition holds one region's years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.columns import WAR_YEARS

POLICIES = ("include", "partially-exclude", "exclude")

# Earliest training year up to which each policy removes the war years.
POLICY_CUTOFF = {"exclude": 1945, "partially-exclude": 1918}


def choose_driver(effort_series: DataFrame, catch_series: DataFrame, min_years: int = 10, before: int = 1950,
                  key: str = "region_key") -> DataFrame:
    """Per effort region: ``catch`` when catch has rows in at least ``min_years`` distinct
    years before ``before``, else ``effort``. Regions with catch alone are ignored."""
    early = (
        catch_series.where(F.col("Year") < before)
        .groupBy(key)
        .agg(F.count_distinct("Year").alias("n_catch_years"))
    )
    regions = effort_series.select(key).distinct()
    out = regions.join(early, key, "left").withColumn("n_catch_years", F.coalesce("n_catch_years", F.lit(0)).cast("long"))
    return out.withColumn("driver", F.when(F.col("n_catch_years") >= min_years, "catch").otherwise("effort"))


def driver_series(effort_series: DataFrame, catch_series: DataFrame, drivers: DataFrame,
                  key: str = "region_key", effort_col: str = "NomActive", catch_col: str = "catch_tot") -> DataFrame:
    """The series each region's trend follows: (key, driver, Year, value)."""
    e = effort_series.select(key, "Year", F.col(effort_col).alias("value")).withColumn("driver", F.lit("effort"))
    c = catch_series.select(key, "Year", F.col(catch_col).alias("value")).withColumn("driver", F.lit("catch"))
    return e.unionByName(c).join(drivers.select(key, "driver"), [key, "driver"]).select(key, "driver", "Year", "value")


def peak_years(series: DataFrame, key: str = "region_key") -> DataFrame:
    """Year of each series' largest value (earliest on ties), its value and the count of later years."""
    peak = series.groupBy(key, "driver").agg(
        F.max_by(F.struct(F.col("Year").alias("peak_year"), F.col("value").alias("peak_value")),
                 F.struct(F.col("value"), -F.col("Year"))).alias("p")
    ).select(key, "driver", "p.peak_year", "p.peak_value")
    later = series.join(peak.select(key, "peak_year"), key).groupBy(key).agg(
        F.count_if(F.col("Year") > F.col("peak_year")).cast("long").alias("n_after")
    )
    return peak.join(later, key)


def training_years(series: DataFrame, peaks: DataFrame, policies: Sequence[str] = POLICIES,
                   key: str = "region_key") -> DataFrame:
    """Years each series is fitted on under each war-year policy: (policy, key, Year, value).

    Candidates are the years up to the peak; a policy removes the war years
    when the earliest candidate year is at or before its cut-off.
    """
    cand = series.join(peaks.select(key, "peak_year"), key).where(F.col("Year") <= F.col("peak_year"))
    first = cand.groupBy(key).agg(F.min("Year").alias("first_year"))
    cand = cand.join(first, key)
    pol = F.explode(F.array(*[F.lit(p) for p in policies])).alias("policy")
    expanded = cand.select(pol, key, "Year", "value", "first_year")
    return expanded.where(~war_removed(F.col("policy"), F.col("first_year"), F.col("Year"))).select(
        "policy", key, "Year", "value"
    )


def war_removed(policy, first_year, year) -> F.Column:
    """True where a policy removes this year from the fit."""
    removes = F.lit(False)
    for name, cutoff in POLICY_CUTOFF.items():
        removes = removes | ((policy == name) & (first_year <= cutoff))
    return removes & year.isin(*WAR_YEARS)


def relative_to_baseline(series: DataFrame, value: str, first: int = 1945, last: int = 1955,
                         key: str = "region_key") -> DataFrame:
    """Each year's ``(value - ref) / ref``, ``ref`` the mean over the region's years in [first, last]."""
    w = Window.partitionBy(key)
    ref = F.avg(F.when(F.col("Year").between(first, last), F.col(value))).over(w)
    out = series.withColumn("ref", ref)
    return out.withColumn("rel", F.try_divide(F.col(value) - F.col("ref"), F.nullif(F.col("ref"), F.lit(0.0))))


def flag_outliers(totals: DataFrame, value: str = "total", key: str = "region", k: float = 2.0) -> DataFrame:
    """Flag years at or above the region's mean plus ``k`` sample standard deviations."""
    w = Window.partitionBy(key)
    out = totals.withColumn("mean", F.avg(value).over(w)).withColumn("sd", F.stddev_samp(value).over(w))
    flag = F.coalesce(F.col(value) >= F.col("mean") + F.lit(k) * F.col("sd"), F.lit(False))
    return out.withColumn("outlier", F.when(F.col("sd").isNull(), F.lit(False)).otherwise(flag))


def repair_outliers(flagged: DataFrame, value: str = "total", key: str = "region") -> DataFrame:
    """Replace an outlier year's value by the mean of the nearest earlier and later
    non-outlier years present (or the one that exists; the value itself if none)."""
    good = F.when(~F.col("outlier"), F.col(value))
    before = Window.partitionBy(key).orderBy("Year").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(key).orderBy("Year").rowsBetween(1, Window.unboundedFollowing)
    prev_v = F.last(good, ignorenulls=True).over(before)
    next_v = F.first(good, ignorenulls=True).over(after)
    both = (prev_v + next_v) / 2
    fill = F.coalesce(both, prev_v, next_v, F.col(value))
    return flagged.withColumn("repaired", F.when(F.col("outlier"), fill).otherwise(F.col(value)))


def top_k_by_total(series: DataFrame, key: str, item: str, value: str, k: int = 5) -> DataFrame:
    """The ``k`` items with the largest total per key (ties by item name), with their ranks."""
    totals = series.groupBy(key, item).agg(F.sum(value).alias("_total"))
    w = Window.partitionBy(key).orderBy(F.col("_total").desc(), F.col(item).asc())
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(key, item, "rank")
