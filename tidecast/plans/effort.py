"""Effort jobs: regional aggregation, sector collapse, gridded release and effort summaries.

Every job reads the tables of ``data_dir`` and returns a DataFrame; jobs whose
task is to publish a table write it under ``out_dir`` (by default a fresh
folder under the session's checkpoint folder) and return the table read back
from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions.columns import sum_or_zero
from tidecast.operators import aggregate as agg
from tidecast.operators.masks import attach_regions
from tidecast.plans.common import (
    EFFORT_KEYED_SQL,
    EFFORT_ROWS_SQL,
    EFFORT_WITH_REGIONS_SQL,
    effort,
    grid_cells,
    regions,
    table,
)
from tidecast.session import work_path
from tidecast.sources.sinks import read_csv, write_csv, write_parquet
from tidecast.sources.tables import EFFORT_MEASURES

EFFORT_BY_REGION_COLUMNS = agg.EFFORT_REGION_KEYS + EFFORT_MEASURES

EFFORT_BY_REGION_SCHEMA = T.StructType(
    [
        T.StructField("eez_country_name", T.StringType()),
        T.StructField("fao_area", T.IntegerType()),
        T.StructField("LME", T.IntegerType()),
        T.StructField("SAUP", T.IntegerType()),
        T.StructField("Gear", T.StringType()),
        T.StructField("FGroup", T.StringType()),
        T.StructField("Sector", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in EFFORT_MEASURES]
    + [T.StructField("Year", T.IntegerType())]
)


def effort_by_region_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional effort aggregate as a lazy DataFrame (not written)."""
    return agg.effort_by_region(effort(spark, data_dir), regions(spark, data_dir)).select(*EFFORT_BY_REGION_COLUMNS)


def effort_by_region_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship: effort summed by EEZ, FAO area, LME, country, gear, group, sector and year.

    Reads the effort records with their declared schema, attaches the three
    masks in one broadcast join, aggregates, and stores the result as Parquet
    partitioned by Year; returns the stored table.
    """
    out = out_dir or work_path(spark, "effort_by_region")
    write_parquet(effort_by_region_table(spark, data_dir), out, partition_by=["Year"])
    return spark.read.schema(EFFORT_BY_REGION_SCHEMA).parquet(out).select(*EFFORT_BY_REGION_COLUMNS)


EFFORT_BY_REGION_SQL = f"""
SELECT Year, eez_country_name, fao_area, LME, SAUP, Gear, FGroup, Sector,
       COALESCE(SUM(NomActive), 0.0) AS NomActive, COALESCE(SUM(EffActive), 0.0) AS EffActive,
       COALESCE(SUM(NV), 0.0) AS NV, COALESCE(SUM(P), 0.0) AS P, COALESCE(SUM(GT), 0.0) AS GT
FROM ({EFFORT_WITH_REGIONS_SQL}) r
GROUP BY Year, eez_country_name, fao_area, LME, SAUP, Gear, FGroup, Sector
"""


def effort_by_model_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effort by overlapping model region; a record counts once in every region holding its cell."""
    result = agg.effort_by_model_region(effort(spark, data_dir), table(spark, data_dir, "region_mask"))
    return result.select("Year", "region", "SAUP", "Gear", "FGroup", "Sector", *EFFORT_MEASURES)


EFFORT_BY_MODEL_REGION_SQL = f"""
SELECT e.Year, m.region, e.SAUP, e.Gear, e.FGroup, e.Sector,
       COALESCE(SUM(NomActive), 0.0) AS NomActive, COALESCE(SUM(EffActive), 0.0) AS EffActive,
       COALESCE(SUM(NV), 0.0) AS NV, COALESCE(SUM(P), 0.0) AS P, COALESCE(SUM(GT), 0.0) AS GT
FROM ({EFFORT_ROWS_SQL}) e
LEFT JOIN (SELECT DISTINCT Lon, Lat, region FROM region_mask) m ON m.Lon = e.Lon AND m.Lat = e.Lat
GROUP BY e.Year, m.region, e.SAUP, e.Gear, e.FGroup, e.Sector
"""

COLLAPSED_COLUMNS = agg.EFFORT_REGION_KEYS + ["NomActive", "NV", "P"]

COLLAPSED_SCHEMA = T.StructType(
    [
        T.StructField("Year", T.IntegerType()),
        T.StructField("eez_country_name", T.StringType()),
        T.StructField("fao_area", T.IntegerType()),
        T.StructField("LME", T.IntegerType()),
        T.StructField("SAUP", T.IntegerType()),
        T.StructField("Gear", T.StringType()),
        T.StructField("FGroup", T.StringType()),
        T.StructField("Sector", T.StringType()),
        T.StructField("NomActive", T.DoubleType()),
        T.StructField("NV", T.DoubleType()),
        T.StructField("P", T.DoubleType()),
    ]
)


def collapse_effort_sectors_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regional effort in two sectors, Industrial and Artisanal, written as CSV with a header.

    The records are relabelled before they are summed, so one aggregation does.
    """
    records = effort(spark, data_dir).select(
        "Year", "Lon", "Lat", "SAUP", "Gear", "FGroup", "Sector", "NomActive", "NV", "P")
    cells = regions(spark, data_dir).select("Lon", "Lat", "LME", "fao_area", "eez_country_name")
    collapsed = agg.collapse_sectors(attach_regions(records, cells)).select(*COLLAPSED_COLUMNS)
    out = out_dir or work_path(spark, "collapse_effort_sectors")
    write_csv(collapsed, out)
    return read_csv(spark, out, COLLAPSED_SCHEMA)


COLLAPSE_EFFORT_SECTORS_SQL = f"""
SELECT Year, eez_country_name, fao_area, LME, SAUP, Gear, FGroup,
       CASE WHEN Sector = 'I' THEN 'Industrial' ELSE 'Artisanal' END AS Sector,
       COALESCE(SUM(NomActive), 0.0) AS NomActive, COALESCE(SUM(NV), 0.0) AS NV, COALESCE(SUM(P), 0.0) AS P
FROM ({EFFORT_WITH_REGIONS_SQL}) r
WHERE Sector IS NOT NULL
GROUP BY ALL
"""

GRIDDED_SCHEMA = T.StructType(
    [
        T.StructField("Lat", T.DoubleType()),
        T.StructField("Lon", T.DoubleType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("NomActive", T.DoubleType()),
        T.StructField("Sector", T.StringType()),
    ]
)


def gridded_effort_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nominal effort per cell and year for each collapsed sector, one stored output per sector."""
    grid = agg.gridded_effort(effort(spark, data_dir))
    out = out_dir or work_path(spark, "gridded_effort")
    write_parquet(grid, out, partition_by=["Sector"])
    stored = spark.read.schema(GRIDDED_SCHEMA).parquet(out)
    return stored.select("Sector", "Lat", "Lon", "Year", "NomActive")


GRIDDED_EFFORT_SQL = f"""
SELECT CASE WHEN Sector = 'I' THEN 'Industrial' ELSE 'Artisanal' END AS Sector, Lat, Lon, Year,
       COALESCE(SUM(NomActive), 0.0) AS NomActive
FROM ({EFFORT_ROWS_SQL}) e
WHERE Sector IS NOT NULL
GROUP BY ALL
"""


def hierarchy_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nominal effort per LME, per EEZ, per FAO area and overall, from one scan."""
    with_regions = attach_regions(
        effort(spark, data_dir).select("Lon", "Lat", "NomActive"),
        regions(spark, data_dir).select("Lon", "Lat", "LME", "fao_area", "eez_country_name"),
    )
    return agg.hierarchy_totals(with_regions)


HIERARCHY_TOTALS_SQL = f"""
WITH r AS ({EFFORT_WITH_REGIONS_SQL})
SELECT 'lme' AS level, CAST(LME AS VARCHAR) AS value, COALESCE(SUM(NomActive), 0.0) AS NomActive FROM r GROUP BY LME
UNION ALL
SELECT 'eez', eez_country_name, COALESCE(SUM(NomActive), 0.0) FROM r GROUP BY eez_country_name
UNION ALL
SELECT 'fao', CAST(fao_area AS VARCHAR), COALESCE(SUM(NomActive), 0.0) FROM r GROUP BY fao_area
UNION ALL
SELECT 'all', NULL, COALESCE(SUM(NomActive), 0.0) FROM r
"""


def excluded_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of nominal effort in the unknown-EEZ group, per LME and overall."""
    cells = grid_cells(spark, data_dir).select("Lon", "Lat", "LME")
    with_lme = attach_regions(effort(spark, data_dir).select("Lon", "Lat", "FGroup", "NomActive"), cells)
    return agg.excluded_share(with_lme)


EXCLUDED_SHARE_SQL = f"""
WITH r AS (SELECT e.*, g.LME FROM ({EFFORT_ROWS_SQL}) e LEFT JOIN grid_cells g ON g.Lon = e.Lon AND g.Lat = e.Lat),
t AS (
  SELECT 'lme' AS scope, LME, COALESCE(SUM(NomActive) FILTER (WHERE FGroup = 'Unknown_EEZ'), 0.0) AS excluded,
         COALESCE(SUM(NomActive), 0.0) AS total FROM r GROUP BY LME
  UNION ALL
  SELECT 'all', NULL, COALESCE(SUM(NomActive) FILTER (WHERE FGroup = 'Unknown_EEZ'), 0.0),
         COALESCE(SUM(NomActive), 0.0) FROM r)
SELECT scope, LME, excluded, total, CASE WHEN total = 0 THEN NULL ELSE 100.0 * excluded / total END AS pct FROM t
"""


def effort_year_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly nominal and effective effort by sector and fishing country, with record counts."""
    return effort(spark, data_dir).groupBy("Year", "Sector", "SAUP").agg(
        sum_or_zero("NomActive").alias("NomActive"),
        sum_or_zero("EffActive").alias("EffActive"),
        F.count(F.lit(1)).alias("n_rows"),
    )


EFFORT_YEAR_TOTALS_SQL = f"""
SELECT Year, Sector, SAUP, COALESCE(SUM(NomActive), 0.0) AS NomActive, COALESCE(SUM(EffActive), 0.0) AS EffActive,
       COUNT(*) AS n_rows
FROM ({EFFORT_ROWS_SQL}) e GROUP BY Year, Sector, SAUP
"""


def effort_days_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fishing days as summed nominal effort over summed engine power, per country, gear and year.

    Only records holding both values count; the ratio is of sums, not a mean
    of per-record ratios.
    """
    e = effort(spark, data_dir)
    both = F.col("NomActive").isNotNull() & F.col("P").isNotNull()
    out = e.groupBy("SAUP", "Gear", "Year").agg(
        F.sum(F.when(both, F.col("NomActive"))).alias("nom"),
        F.sum(F.when(both, F.col("P"))).alias("power"),
    )
    return out.withColumn("days", F.try_divide(F.col("nom"), F.nullif(F.col("power"), F.lit(0.0))))


EFFORT_DAYS_RATIO_SQL = f"""
SELECT SAUP, Gear, Year, nom, power, CASE WHEN power = 0 THEN NULL ELSE nom / power END AS days FROM (
  SELECT SAUP, Gear, Year,
         SUM(NomActive) FILTER (WHERE NomActive IS NOT NULL AND P IS NOT NULL) AS nom,
         SUM(P) FILTER (WHERE NomActive IS NOT NULL AND P IS NOT NULL) AS power
  FROM ({EFFORT_ROWS_SQL}) e GROUP BY SAUP, Gear, Year) t
"""

RAW_SECTORS = ["I", "APW", "UP"]


def effort_sector_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nominal effort per year and LME with the three raw sectors side by side (a pivot)."""
    cells = grid_cells(spark, data_dir).select("Lon", "Lat", "LME")
    e = attach_regions(effort(spark, data_dir).select("Year", "Lon", "Lat", "Sector", "NomActive"), cells)
    present = F.when(F.count(F.lit(1)) > 0, F.coalesce(F.sum("NomActive"), F.lit(0.0)))
    wide = e.groupBy("Year", "LME").pivot("Sector", RAW_SECTORS).agg(present)
    return wide.select("Year", "LME", *[F.col(s).cast("double").alias(s) for s in RAW_SECTORS])


EFFORT_SECTOR_WIDE_SQL = f"""
SELECT e.Year, g.LME,
  CASE WHEN COUNT(*) FILTER (WHERE Sector = 'I') > 0 THEN COALESCE(SUM(NomActive) FILTER (WHERE Sector = 'I'), 0.0) END AS I,
  CASE WHEN COUNT(*) FILTER (WHERE Sector = 'APW') > 0 THEN COALESCE(SUM(NomActive) FILTER (WHERE Sector = 'APW'), 0.0) END AS APW,
  CASE WHEN COUNT(*) FILTER (WHERE Sector = 'UP') > 0 THEN COALESCE(SUM(NomActive) FILTER (WHERE Sector = 'UP'), 0.0) END AS UP
FROM ({EFFORT_ROWS_SQL}) e LEFT JOIN grid_cells g ON g.Lon = e.Lon AND g.Lat = e.Lat
GROUP BY e.Year, g.LME
"""


def active_cells_approx_job(spark: SparkSession, data_dir: str, log2_size: int = 14) -> DataFrame:
    """Approximate fishing footprint: distinct cells with positive effort per country and year.

    Uses HyperLogLog sketches of 2^``log2_size`` registers at most, which merge across tasks in
    bounded memory per group however many records a country holds, and are exact for small groups.
    """
    fished = F.when(F.col("NomActive") > 0, F.xxhash64("Lon", "Lat"))
    sketch = F.hll_sketch_agg(fished, F.lit(log2_size))
    return effort(spark, data_dir).groupBy("SAUP", "Year").agg(F.hll_sketch_estimate(sketch).alias("n_cells"))


ACTIVE_CELLS_EXACT_SQL = f"""
SELECT SAUP, Year, COUNT(DISTINCT CASE WHEN NomActive > 0 THEN (Lon, Lat) END) AS n_cells
FROM ({EFFORT_ROWS_SQL}) e GROUP BY SAUP, Year
"""


def effort_region_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual nominal effort per reconstruction region key, unknown-EEZ group dropped."""
    cells = grid_cells(spark, data_dir).select("Lon", "Lat", "LME", "fao_area")
    e = attach_regions(effort(spark, data_dir).select("Year", "Lon", "Lat", "FGroup", "NomActive"), cells, "inner")
    return agg.effort_region_series(e).select("region_key", "Year", "NomActive")


EFFORT_REGION_SERIES_SQL = f"""
SELECT region_key, Year, COALESCE(SUM(NomActive), 0.0) AS NomActive
FROM ({EFFORT_KEYED_SQL}) k GROUP BY region_key, Year
"""


def effort_grid_matrix_job(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """One year's gridded nominal effort as a matrix: a row per latitude, a column per longitude.

    The year defaults to the latest year present. The columns are the 720
    longitudes of the half-degree grid in ascending order (``lon_-12.75``),
    whatever the data hold, and ``off_grid`` for effort at other longitudes;
    places without effort hold null.
    """
    e = effort(spark, data_dir)
    if year is None:
        year = e.agg(F.max("Year")).first()[0]
    column = ((F.col("Lon") + 179.75) * 2).cast("int")
    on_grid = F.col("Lon").between(-179.75, 179.75) & (column / 2 - 179.75 == F.col("Lon"))
    placed = e.where(F.col("Year") == year).select("Lat", F.when(on_grid, column).otherwise(-1).alias("column"), "NomActive")
    wide = placed.groupBy("Lat").pivot("column", [*range(720), -1]).agg(sum_or_zero("NomActive"))
    return wide.select(
        F.lit(year).cast("int").alias("Year"), "Lat",
        *[F.col(f"`{k}`").alias(f"lon_{k / 2 - 179.75}") for k in range(720)], F.col("`-1`").alias("off_grid"),
    ).orderBy("Lat")
