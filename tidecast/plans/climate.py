"""Climate jobs: yearly cell means, latitude-weighted regional means, spin-up forcing,
point series and first-to-last-year change of the monthly climate grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import climate as C
from tidecast.operators.masks import model_region_bridge
from tidecast.plans.common import grid_cells, table


def annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.annual_cell_means(table(spark, data_dir, "climate_grid"))


def climate_annual_cell_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean per cell, run and variable after removing fill values and converting units."""
    return annual(spark, data_dir).select("run", "variable", "Lon", "Lat", "Year", "value", "n_months")


# Month values with fill values and NaN as null and intpp in mg C/m2/day.
CLIMATE_MONTHS_SQL = """
SELECT run, variable, Lon, Lat, time,
       CASE WHEN value IS NULL OR isnan(value) OR value > 1e19 THEN NULL
            WHEN variable = 'intpp' THEN value * 12 * 86400 * 1000 ELSE value END AS value
FROM climate_grid
"""

CLIMATE_ANNUAL_CELL_MEAN_SQL = f"""
SELECT run, variable, Lon, Lat, CAST(year(time) AS INTEGER) AS Year, AVG(value) AS value,
       COUNT(value) AS n_months
FROM ({CLIMATE_MONTHS_SQL}) m GROUP BY 1, 2, 3, 4, 5
"""


def climate_zonal_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude-weighted yearly means per LME, run and variable."""
    cells = grid_cells(spark, data_dir).select("Lon", "Lat", "LME")
    return C.zonal_means(annual(spark, data_dir), cells, "LME")


CLIMATE_ZONAL_MEAN_SQL = f"""
WITH a AS ({CLIMATE_ANNUAL_CELL_MEAN_SQL}),
g AS (SELECT Lon, Lat, LME, cos(radians(Lat)) AS w FROM grid_cells),
tot AS (SELECT LME, SUM(w) AS w_all FROM g GROUP BY 1)
SELECT a.run, a.variable, g.LME, a.Year,
       SUM(a.value * g.w) / MIN(tot.w_all) AS mean_all,
       SUM(a.value * g.w) / SUM(g.w) AS mean_valid
FROM a JOIN g ON g.Lon = a.Lon AND g.Lat = a.Lat JOIN tot ON tot.LME = g.LME
WHERE a.value IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def climate_zonal_mean_regional_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude-weighted yearly means per overlapping model region, run and variable: the
    climate forcing of the regional models. A cell counts in every region holding it;
    repeated mask rows count once."""
    cells = model_region_bridge(table(spark, data_dir, "region_mask"))
    return C.zonal_means(annual(spark, data_dir), cells, "region")


CLIMATE_ZONAL_MEAN_REGIONAL_SQL = f"""
WITH a AS ({CLIMATE_ANNUAL_CELL_MEAN_SQL}),
g AS (SELECT Lon, Lat, region, cos(radians(Lat)) AS w FROM (SELECT DISTINCT Lon, Lat, region FROM region_mask) m),
tot AS (SELECT region, SUM(w) AS w_all FROM g GROUP BY 1)
SELECT a.run, a.variable, g.region, a.Year,
       SUM(a.value * g.w) / MIN(tot.w_all) AS mean_all,
       SUM(a.value * g.w) / SUM(g.w) AS mean_valid
FROM a JOIN g ON g.Lon = a.Lon AND g.Lat = a.Lat JOIN tot ON tot.region = g.region
WHERE a.value IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def climate_spinup_forcing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly forcing from 1841 for both runs, cycling the control run's 1961-1980 years."""
    return C.spinup_forcing(annual(spark, data_dir)).select("run", "variable", "Lon", "Lat", "Year", "value")


CLIMATE_SPINUP_FORCING_SQL = f"""
WITH a AS ({CLIMATE_ANNUAL_CELL_MEAN_SQL}),
own AS (SELECT * FROM a WHERE run IN ('obsclim', 'ctrlclim')),
layers AS (SELECT DISTINCT run, variable, Lon, Lat FROM own),
back AS (SELECT l.run, l.variable, l.Lon, l.Lat, CAST(y.Year AS INTEGER) AS Year
         FROM layers l, range(1841, 1961) y(Year))
SELECT b.run, b.variable, b.Lon, b.Lat, b.Year, c.value
FROM back b LEFT JOIN a c
  ON c.run = 'ctrlclim' AND c.variable = b.variable AND c.Lon = b.Lon AND c.Lat = b.Lat
 AND c.Year = 1961 + ((b.Year - 1841) % 20)
UNION ALL
SELECT run, variable, Lon, Lat, Year, value FROM own WHERE Year >= 1961
"""


def climate_point_series_job(spark: SparkSession, data_dir: str, points: DataFrame) -> DataFrame:
    """Monthly series at each point (point_id, x, y), read from the cell holding it."""
    return C.point_series(table(spark, data_dir, "climate_grid"), points)


def climate_layer_difference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in each cell's yearly mean from 1961 to 2010, per run and variable."""
    return C.layer_difference(annual(spark, data_dir)).select(
        "run", "variable", "Lon", "Lat", "first", "last", "diff"
    )


CLIMATE_LAYER_DIFFERENCE_SQL = f"""
WITH a AS ({CLIMATE_ANNUAL_CELL_MEAN_SQL})
SELECT run, variable, Lon, Lat,
       MAX(CASE WHEN Year = 1961 THEN value END) AS first,
       MAX(CASE WHEN Year = 2010 THEN value END) AS last,
       MAX(CASE WHEN Year = 2010 THEN value END) - MAX(CASE WHEN Year = 1961 THEN value END) AS diff
FROM a GROUP BY 1, 2, 3, 4
"""
