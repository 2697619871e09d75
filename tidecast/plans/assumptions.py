"""Jobs that test the reconstruction's assumptions on the observed years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import series as S
from tidecast.operators.assumptions import backtest_driver, compare_war_years
from tidecast.operators.trend import fit_trends
from tidecast.plans.common import CATCH_KEYED_SQL, EFFORT_KEYED_SQL
from tidecast.plans.reconstruct import GLOBAL, catch_series, effort_region_years, k_table, keep


def backtest_catch_driver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's observed effort after 1955 beside the effort predicted from its catch."""
    return backtest_driver(effort_region_years(spark, data_dir, GLOBAL), catch_series(spark, data_dir))


BACKTEST_CATCH_DRIVER_SQL = f"""
WITH e AS (SELECT region_key, Year, COALESCE(SUM(NomActive), 0.0) AS effort FROM ({EFFORT_KEYED_SQL}) r GROUP BY ALL),
c AS (SELECT region_key, Year, COALESCE(SUM(catch_tot), 0.0) AS catch FROM ({CATCH_KEYED_SQL}) r GROUP BY ALL),
re AS (SELECT region_key, AVG(effort) AS effort_ref FROM e WHERE Year BETWEEN 1945 AND 1955 GROUP BY ALL),
rc AS (SELECT region_key, AVG(catch) AS catch_ref FROM c WHERE Year BETWEEN 1945 AND 1955 GROUP BY ALL),
p AS (SELECT e.region_key, e.Year, effort AS observed, CASE WHEN catch_ref <> 0 THEN effort_ref * catch / catch_ref END AS predicted
      FROM e JOIN c USING (region_key, Year) LEFT JOIN re USING (region_key) LEFT JOIN rc USING (region_key) WHERE e.Year > 1955)
SELECT *, CASE WHEN observed <> 0 THEN predicted / observed END AS ratio FROM p
"""


def readd_war_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstructed effort of the war years with and without the observed catch put back into the fitted trend.

    Covers the regions whose history follows catch. One trend per region, fitted
    without war years, serves both policies.
    """
    years = keep(effort_region_years(spark, data_dir, GLOBAL))
    effort = years.select("region_key", "Year", "NomActive")
    every = keep(catch_series(spark, data_dir))
    drivers = S.choose_driver(effort, every).where(F.col("driver") == "catch")
    catch = keep(every.join(drivers.select("region_key"), "region_key", "left_semi"))
    series = catch.select("region_key", F.lit("catch").alias("driver"), "Year", F.col("catch_tot").alias("value"))
    peaks = keep(S.peak_years(series))
    training = keep(S.training_years(series, peaks, ["exclude"]))
    fits = keep(fit_trends(training, peaks, k_table(spark, years, GLOBAL)))
    return compare_war_years(effort, catch, peaks, fits)
