"""Tests of what the reconstruction assumes: that effort follows catch, and that war years may be left out.

All inputs are series of one row per region and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.columns import is_war_year
from tidecast.operators.reconstruct import LEAST_BASELINE, READD_CUTOFF

REFERENCE = (1945, 1955)


def backtest_driver(effort: DataFrame, catch: DataFrame, reference: tuple[int, int] = REFERENCE,
                    key: str = "region_key") -> DataFrame:
    """Observed effort after the reference years beside the effort that catch alone would predict.

    Both series are scaled by their means over the reference years. Returns the
    years that have both; the prediction is null without usable references.
    """
    in_reference = F.col("Year").between(*reference)
    stacked = effort.select(key, "Year", F.col("NomActive").alias("observed")).unionByName(
        catch.select(key, "Year", F.col("catch_tot").alias("catch")), allowMissingColumns=True)
    refs = stacked.where(in_reference).groupBy(key).agg(F.avg("observed").alias("effort_ref"), F.avg("catch").alias("catch_ref"))
    years = stacked.where(F.col("Year") > reference[1]).groupBy(key, "Year").agg(
        F.max("observed").alias("observed"), F.max("catch").alias("catch")).where("observed IS NOT NULL AND catch IS NOT NULL")
    predicted = F.col("effort_ref") * F.col("catch") / F.nullif(F.col("catch_ref"), F.lit(0.0))
    return years.join(refs, key, "left").select(
        key, "Year", "observed", predicted.alias("predicted"),
        (predicted / F.nullif(F.col("observed"), F.lit(0.0))).alias("ratio"))


def compare_war_years(effort: DataFrame, catch: DataFrame, peaks: DataFrame, fits: DataFrame,
                      reference: tuple[int, int] = REFERENCE, key: str = "region_key") -> DataFrame:
    """Reconstructed effort of each war year from the fitted trend and from the observed catch put back into it.

    ``fits`` holds the trends (``pred``) fitted without war years up to each
    region's peak. A policy puts catch back only where the catch series starts
    early enough (:data:`~tidecast.operators.reconstruct.READD_CUTOFF`). A
    reference far below the region's war years would only scale noise, so both
    results are null there, as they are without a reference.
    """
    in_reference = F.col("Year").between(*reference)
    effort_ref = effort.where(in_reference).groupBy(key).agg(F.avg("NomActive").alias("effort_ref"))
    fitted_ref = fits.where(in_reference).groupBy(key).agg(F.avg("pred").alias("fitted_ref"))
    first = catch.groupBy(key).agg(F.min("Year").alias("first_year"))
    policies = F.array_compact(F.array(*[
        F.when(F.col("first_year") <= cutoff, F.lit(policy)) for policy, cutoff in READD_CUTOFF.items()]))
    war = catch.where(is_war_year()).join(peaks.select(key, "peak_year"), key).where(F.col("Year") <= F.col("peak_year"))
    rows = war.join(first, key).join(fits.select(key, "Year", F.col("pred").alias("fitted")), [key, "Year"], "left").join(
        fitted_ref, key, "left").join(effort_ref, key, "left")

    largest = F.max(F.greatest("catch_tot", "fitted")).over(Window.partitionBy(key))
    usable = (F.col("fitted_ref") > 0) & (F.col("fitted_ref") >= LEAST_BASELINE * largest)

    def scaled(trend: str):
        return F.when(usable, F.col("effort_ref") * F.col(trend) / F.col("fitted_ref"))

    return rows.withColumn("observed", F.col("catch_tot")).select(
        F.explode(policies).alias("policy"), key, "Year", "observed", "fitted", "fitted_ref", "effort_ref",
        scaled("fitted").alias("no_add"), scaled("observed").alias("re_add"))
