"""Jobs that make or correct cell masks from raw sources. Each writes its mask and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import mask_sources as MS
from tidecast.plans.common import EFFORT_ROWS_SQL, effort, grid_cells, table
from tidecast.plans.masks import FEATURE_COVERAGE_SQL
from tidecast.session import work_path
from tidecast.sources.sinks import write_parquet


def apply_mask_corrections_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correct single cells of the LME and FAO masks, write the corrected mask and report the effort that moves."""
    corrected = MS.correct_mask(grid_cells(spark, data_dir), table(spark, data_dir, "mask_corrections"))
    write_parquet(corrected.select("Lon", "Lat", F.col("LME_after").alias("LME"), F.col("fao_after").alias("fao_area")),
                  out_dir or work_path(spark, "corrected_mask"))
    return MS.moved_effort(effort(spark, data_dir), corrected)


APPLY_MASK_CORRECTIONS_SQL = f"""
WITH c AS (
  SELECT Lon, Lat, arg_max(LME, issued) FILTER (LME IS NOT NULL) AS LME, arg_max(fao_area, issued) FILTER (fao_area IS NOT NULL) AS fao
  FROM mask_corrections GROUP BY Lon, Lat),
m AS (
  SELECT COALESCE(g.Lon, c.Lon) AS Lon, COALESCE(g.Lat, c.Lat) AS Lat, g.LME AS LME_before, g.fao_area AS fao_before,
         COALESCE(c.LME, g.LME) AS LME_after, COALESCE(c.fao, g.fao_area) AS fao_after
  FROM grid_cells g FULL JOIN c ON c.Lon = g.Lon AND c.Lat = g.Lat)
SELECT Year, LME_before, fao_before, LME_after, fao_after, COUNT(*) AS n_records, COALESCE(SUM(NomActive), 0.0) AS NomActive
FROM ({EFFORT_ROWS_SQL}) e JOIN m ON m.Lon = e.Lon AND m.Lat = e.Lat
WHERE LME_before IS DISTINCT FROM LME_after OR fao_before IS DISTINCT FROM fao_after GROUP BY ALL
"""


def area_mask_from_codes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The coded one-degree grid of model areas as a half-degree mask with area names, stored as Parquet."""
    mask = MS.model_area_mask(table(spark, data_dir, "area_codes"))
    out = out_dir or work_path(spark, "model_area_mask")
    write_parquet(mask, out)
    return spark.read.schema(mask.schema).parquet(out)


AREA_MASK_FROM_CODES_SQL = """
WITH d AS (SELECT unnest([-0.25, 0.25]) AS step)
SELECT lon - 180 + x.step AS Lon, lat + y.step AS Lat,
       CASE WHEN value IS NULL OR isnan(value) OR value > 30 THEN 'Land' WHEN value = 0 THEN 'Undefine_sea'
            WHEN value IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) THEN
              ['Humboldt', 'North_Sea', 'Mediterranean', 'Baltic_Sea', 'SE_Australia', 'East_Bass_Strait', 'Cook_Strait',
               'Hawaiian_long_line', 'Benguela', 'EBS_Shelf'][CAST(value AS INTEGER)] END AS model_area_name
FROM area_codes, d x, d y
"""


def named_zone_mask_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every grid cell's named zone from raw outlines.

    Writes the mask and the zone ids that win no cell below ``out_dir``, as
    ``mask`` and ``lost_zones``, and returns the mask.
    """
    features, out = table(spark, data_dir, "zone_features"), out_dir or work_path(spark, "named_zones")
    zones = MS.named_zones(features, table(spark, data_dir, "grid_cells"))
    write_parquet(zones, os.path.join(out, "mask"))
    stored = spark.read.schema(zones.schema).parquet(os.path.join(out, "mask"))
    write_parquet(MS.lost_zone_ids(features, stored), os.path.join(out, "lost_zones"))
    return stored.drop("feature_id", "zone_id")


NAMED_ZONE_MASK_SQL = f"""
WITH zone_polygons AS (SELECT feature_id, 'zone' AS layer, '' AS region, rings FROM zone_features),
w AS (SELECT Seq, Lon, Lat, MAX(feature_id) AS feature_id FROM ({FEATURE_COVERAGE_SQL}) c GROUP BY ALL)
SELECT Seq, Lon, Lat, CASE WHEN ID_mrgd <= 88 THEN 0 ELSE ID_mrgd END AS ID_mrgd, CASE WHEN ID_mrgd <= 88 THEN NULL ELSE continent END AS continent,
       CASE WHEN ID_mrgd <= 88 THEN 'High Seas' WHEN figure_name IS NULL THEN SOVEREIGN1 ELSE fao_official END AS fao_official,
       CASE WHEN ID_mrgd <= 88 THEN 'High Seas' WHEN figure_name IS NULL THEN SOVEREIGN1 ELSE Country_FAO END AS Country_FAO,
       CASE WHEN ID_mrgd <= 88 THEN 'High Seas' WHEN figure_name IS NULL THEN SOVEREIGN1 ELSE figure_name END AS figure_name
FROM w JOIN zone_features USING (feature_id)
"""
