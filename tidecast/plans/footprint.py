"""Footprint jobs: how hard each part of the sea is fished, and where the fishing grounds lie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import footprint as FP
from tidecast.plans.common import EFFORT_ROWS_SQL, effort, grid_cells


def effort_intensity_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sea area and effort in each order of magnitude of effort per cell, by sector and year."""
    return FP.intensity_classes(effort(spark, data_dir), grid_cells(spark, data_dir)).select(
        "Sector", "Year", "magnitude", "n_cells", "area_km2", "NomActive")


EFFORT_INTENSITY_CLASSES_SQL = f"""
WITH s AS (
  SELECT CASE WHEN Sector = 'I' THEN 'Industrial' ELSE 'Artisanal' END AS Sector, Year, Lon, Lat, COALESCE(SUM(NomActive), 0.0) AS x
  FROM ({EFFORT_ROWS_SQL}) e WHERE Sector IS NOT NULL GROUP BY ALL),
r AS (
  SELECT Sector, Year, Area,
         CASE WHEN abs(x - floor(x) - 0.5) > 1e-6 THEN round(x) WHEN floor(x) % 2 = 0 THEN floor(x) ELSE floor(x) + 1 END AS whole
  FROM s JOIN grid_cells g ON g.Lon = s.Lon AND g.Lat = s.Lat)
SELECT Sector, Year, CASE WHEN whole > 0 THEN CAST(length(CAST(CAST(whole AS BIGINT) AS VARCHAR)) - 1 AS INTEGER) END AS magnitude,
       COUNT(*) AS n_cells, SUM(Area) AS area_km2, SUM(whole) AS NomActive
FROM r GROUP BY ALL
"""


def fishing_grounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected areas of each sector's most heavily fished cells, which together hold 95% of its effort."""
    return FP.fishing_grounds(effort(spark, data_dir), grid_cells(spark, data_dir))


# Every ground's smallest cell has no smaller neighbour, so only such cells are followed.
FISHING_GROUNDS_SQL = f"""
WITH RECURSIVE s AS (
  SELECT CASE WHEN e.Sector = 'I' THEN 'Industrial' ELSE 'Artisanal' END AS Sector, g.Seq, g.Area, SUM(NomActive) AS x
  FROM ({EFFORT_ROWS_SQL}) e JOIN grid_cells g ON g.Lon = e.Lon AND g.Lat = e.Lat WHERE e.Sector IS NOT NULL GROUP BY ALL),
c AS (SELECT *, SUM(x) OVER (PARTITION BY Sector ORDER BY x DESC, Seq ROWS UNBOUNDED PRECEDING) AS held,
             SUM(x) OVER (PARTITION BY Sector) AS total, row_number() OVER (PARTITION BY Sector ORDER BY x DESC, Seq) AS place
      FROM s WHERE x > 0),
k AS MATERIALIZED (SELECT Sector, Seq, (Seq - 1) // 720 AS j, (Seq - 1) % 720 AS i, Area, x FROM c WHERE held <= 0.95 * total OR place = 1),
n AS MATERIALIZED (
  SELECT a.Sector, a.Seq AS a, b.Seq AS b FROM k a JOIN k b
  ON b.Sector = a.Sector AND b.j BETWEEN a.j - 1 AND a.j + 1 AND (b.i - a.i + 720) % 720 IN (0, 1, 719) AND a.Seq <> b.Seq),
r AS (
  SELECT Sector, Seq, Seq AS root FROM k WHERE NOT EXISTS (FROM n WHERE n.Sector = k.Sector AND n.a = k.Seq AND n.b < k.Seq)
  UNION SELECT n.Sector, n.b, r.root FROM r JOIN n ON n.Sector = r.Sector AND n.a = r.Seq),
l AS (SELECT Sector, Seq, MIN(root) AS ground FROM r GROUP BY ALL)
SELECT Sector, ground, COUNT(*) AS n_cells, SUM(Area) AS area_km2, SUM(x) AS NomActive FROM l JOIN k USING (Sector, Seq) GROUP BY ALL
"""
