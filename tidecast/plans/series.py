"""Series jobs: the per-region annual series behind the historical reconstruction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import UNKNOWN_EEZ, region_key, sum_or_zero
from tidecast.operators import aggregate as agg
from tidecast.operators import series as S
from tidecast.operators.masks import attach_model_regions, attach_regions
from tidecast.plans.common import CATCH_KEYED_SQL, EFFORT_KEYED_SQL, EFFORT_ROWS_SQL, effort, grid_cells, table


def keyed_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effort records in a grid cell, outside the unknown-EEZ group, with their region key."""
    cells = grid_cells(spark, data_dir).select("Lon", "Lat", "LME", "fao_area")
    e = effort(spark, data_dir).where(F.col("FGroup").isNotNull() & (F.col("FGroup") != UNKNOWN_EEZ))
    return attach_regions(e, cells, "inner").withColumn("region_key", region_key())


def keyed_catch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch records in a grid cell with catch_tot and their region key."""
    cells = grid_cells(spark, data_dir).select("Lon", "Lat", "LME", "fao_area")
    c = agg.catch_with_total(table(spark, data_dir, "catch_cells"))
    return attach_regions(c, cells, "inner").withColumn("region_key", region_key())


def region_series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Annual effort (NomActive) and catch (catch_tot) per region key."""
    e = keyed_effort(spark, data_dir).groupBy("region_key", "Year").agg(sum_or_zero("NomActive").alias("NomActive"))
    c = keyed_catch(spark, data_dir).groupBy("region_key", "Year").agg(sum_or_zero("catch_tot").alias("catch_tot"))
    return e, c


def driver_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(drivers, driver series) of every effort region."""
    e, c = region_series(spark, data_dir)
    drivers = S.choose_driver(e, c)
    return drivers, S.driver_series(e, c, drivers)


def choose_driver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, whether the trend follows catch (ten or more catch years before 1950) or effort."""
    e, c = region_series(spark, data_dir)
    return S.choose_driver(e, c).select("region_key", "n_catch_years", "driver")


DRIVERS_SQL = f"""
SELECT r.region_key, COALESCE(n.n, 0) AS n_catch_years,
       CASE WHEN COALESCE(n.n, 0) >= 10 THEN 'catch' ELSE 'effort' END AS driver
FROM (SELECT DISTINCT region_key FROM ({EFFORT_KEYED_SQL}) e) r
LEFT JOIN (SELECT region_key, COUNT(DISTINCT Year) AS n FROM ({CATCH_KEYED_SQL}) c WHERE Year < 1950 GROUP BY 1) n
  ON n.region_key = r.region_key
"""

CHOOSE_DRIVER_SQL = DRIVERS_SQL

DRIVER_SERIES_SQL = f"""
WITH d AS ({DRIVERS_SQL}),
es AS (SELECT region_key, Year, COALESCE(SUM(NomActive), 0.0) AS value FROM ({EFFORT_KEYED_SQL}) e GROUP BY 1, 2),
cs AS (SELECT region_key, Year, COALESCE(SUM(catch_tot), 0.0) AS value FROM ({CATCH_KEYED_SQL}) c GROUP BY 1, 2)
SELECT d.region_key, d.driver, es.Year, es.value FROM d JOIN es ON es.region_key = d.region_key WHERE d.driver = 'effort'
UNION ALL
SELECT d.region_key, d.driver, cs.Year, cs.value FROM d JOIN cs ON cs.region_key = d.region_key WHERE d.driver = 'catch'
"""


def driver_peak_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's peak year of its driver series (earliest on ties) and the years after it."""
    _, ds = driver_table(spark, data_dir)
    return S.peak_years(ds).select("region_key", "driver", "peak_year", "peak_value", "n_after")


PEAKS_SQL = f"""
WITH s AS ({DRIVER_SERIES_SQL}),
p AS (SELECT region_key, driver, arg_max(Year, (value, -Year)) AS peak_year, MAX(value) AS peak_value FROM s GROUP BY 1, 2)
SELECT p.region_key, p.driver, p.peak_year, p.peak_value,
       (SELECT COUNT(*) FROM s WHERE s.region_key = p.region_key AND s.Year > p.peak_year) AS n_after
FROM p
"""

DRIVER_PEAK_YEAR_SQL = PEAKS_SQL


def training_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years each region's trend is fitted on under each of the three war-year policies."""
    _, ds = driver_table(spark, data_dir)
    return S.training_years(ds, S.peak_years(ds))


TRAINING_YEARS_SQL = f"""
WITH s AS ({DRIVER_SERIES_SQL}), p AS ({PEAKS_SQL}),
c AS (SELECT s.region_key, s.Year, s.value FROM s JOIN p ON p.region_key = s.region_key WHERE s.Year <= p.peak_year),
f AS (SELECT region_key, MIN(Year) AS first_year FROM c GROUP BY 1),
pol AS (SELECT * FROM (VALUES ('include'), ('partially-exclude'), ('exclude')) t(policy))
SELECT pol.policy, c.region_key, c.Year, c.value
FROM c JOIN f ON f.region_key = c.region_key, pol
WHERE NOT (c.Year IN (1914, 1915, 1916, 1917, 1918, 1939, 1940, 1941, 1942, 1943, 1944, 1945)
           AND ((pol.policy = 'exclude' AND f.first_year <= 1945)
                OR (pol.policy = 'partially-exclude' AND f.first_year <= 1918)))
"""


def relative_to_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's annual effort relative to its 1945-1955 mean."""
    e, _ = region_series(spark, data_dir)
    totals = e.select("region_key", "Year", F.col("NomActive").alias("total"))
    return S.relative_to_baseline(totals, "total").select("region_key", "Year", "total", "ref", "rel")


RELATIVE_TO_BASELINE_SQL = f"""
WITH s AS (SELECT region_key, Year, COALESCE(SUM(NomActive), 0.0) AS total FROM ({EFFORT_KEYED_SQL}) e GROUP BY 1, 2),
r AS (SELECT region_key, AVG(total) FILTER (WHERE Year BETWEEN 1945 AND 1955) AS ref FROM s GROUP BY 1)
SELECT s.region_key, s.Year, s.total, r.ref, CASE WHEN r.ref = 0 THEN NULL ELSE (s.total - r.ref) / r.ref END AS rel
FROM s JOIN r ON r.region_key = s.region_key
"""


def top_gear_series_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Full annual series of the ``k`` largest gears of each reconstruction region."""
    by_gear = keyed_effort(spark, data_dir).groupBy("region_key", "Gear", "Year").agg(
        sum_or_zero("NomActive").alias("NomActive")
    )
    top = S.top_k_by_total(by_gear, "region_key", "Gear", "NomActive", k)
    return by_gear.join(top, ["region_key", "Gear"]).select("region_key", "Gear", "rank", "Year", "NomActive")


TOP_GEAR_SERIES_SQL = f"""
WITH s AS (SELECT region_key, Gear, Year, COALESCE(SUM(NomActive), 0.0) AS NomActive FROM ({EFFORT_KEYED_SQL}) e GROUP BY 1, 2, 3),
t AS (SELECT region_key, Gear, SUM(NomActive) AS total FROM s GROUP BY 1, 2),
r AS (SELECT region_key, Gear, CAST(row_number() OVER (PARTITION BY region_key ORDER BY total DESC, Gear COLLATE "C") AS INTEGER) AS rank FROM t)
SELECT s.region_key, s.Gear, r.rank, s.Year, s.NomActive
FROM s JOIN r ON r.region_key = s.region_key AND r.Gear = s.Gear WHERE r.rank <= 5
"""


def model_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual nominal effort per overlapping model region; records in no region left out."""
    e = effort(spark, data_dir).select("Year", "Lon", "Lat", "NomActive")
    joined = attach_model_regions(e, table(spark, data_dir, "region_mask"), keep_unmatched=False)
    return joined.groupBy("region", "Year").agg(sum_or_zero("NomActive").alias("total"))


def effort_outlier_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years whose model-region effort is at or above the region's mean plus two sample deviations."""
    return S.flag_outliers(model_region_totals(spark, data_dir)).select("region", "Year", "total", "mean", "sd", "outlier")


OUTLIER_YEARS_SQL = f"""
WITH t AS (
  SELECT m.region, e.Year, COALESCE(SUM(e.NomActive), 0.0) AS total
  FROM ({EFFORT_ROWS_SQL}) e JOIN (SELECT DISTINCT Lon, Lat, region FROM region_mask) m ON m.Lon = e.Lon AND m.Lat = e.Lat
  GROUP BY 1, 2),
s AS (SELECT region, AVG(total) AS mean, STDDEV_SAMP(total) AS sd FROM t GROUP BY 1)
SELECT t.region, t.Year, t.total, s.mean, s.sd,
       CASE WHEN s.sd IS NULL THEN FALSE ELSE t.total >= s.mean + 2 * s.sd END AS outlier
FROM t JOIN s ON s.region = t.region
"""

EFFORT_OUTLIER_YEARS_SQL = OUTLIER_YEARS_SQL


def repair_outlier_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier years' model-region effort replaced by the mean of the neighbouring non-outlier years."""
    flagged = S.flag_outliers(model_region_totals(spark, data_dir))
    return S.repair_outliers(flagged).select("region", "Year", "total", "outlier", "repaired")


REPAIR_OUTLIER_YEARS_SQL = f"""
WITH o AS ({OUTLIER_YEARS_SQL}),
n AS (
  SELECT o.*,
    (SELECT total FROM o p WHERE p.region = o.region AND p.Year < o.Year AND NOT p.outlier ORDER BY p.Year DESC LIMIT 1) AS prev_v,
    (SELECT total FROM o q WHERE q.region = o.region AND q.Year > o.Year AND NOT q.outlier ORDER BY q.Year LIMIT 1) AS next_v
  FROM o)
SELECT region, Year, total, outlier,
       CASE WHEN NOT outlier THEN total
            WHEN prev_v IS NOT NULL AND next_v IS NOT NULL THEN (prev_v + next_v) / 2
            ELSE COALESCE(prev_v, next_v, total) END AS repaired
FROM n
"""
