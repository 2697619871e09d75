"""Jobs that look at effort and catch together, and at effort files that were sent twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import fishing as FI
from tidecast.plans.common import CATCH_ROWS_SQL, EFFORT_ROWS_SQL, FGROUP_LABELS_SQL, effort, grid_cells, table
from tidecast.session import work_path


def zone_fleet_access_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who fishes in each country's waters: yearly effort and catch by own and by foreign fleets."""
    return FI.zone_access(effort(spark, data_dir), table(spark, data_dir, "catch_cells"), table(spark, data_dir, "eez_claims"))


ZONE_FLEET_ACCESS_SQL = f"""
WITH z AS (
  SELECT Lon, Lat, FAOname, CNumber FROM eez_claims WHERE DISPUTED IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Lon, Lat ORDER BY DISPUTED, claim_order) = 1),
f AS (SELECT Lon, Lat, Year, SAUP AS country, NomActive AS effort, NULL AS catch FROM ({EFFORT_ROWS_SQL}) e
      UNION ALL SELECT Lon, Lat, Year, CNumber, NULL, catch_tot FROM ({CATCH_ROWS_SQL}) c)
SELECT FAOname AS eez_country_name, CNumber AS holder, Year,
       COALESCE(SUM(effort) FILTER (country = CNumber), 0.0) AS effort_own,
       COALESCE(SUM(effort) FILTER (country <> CNumber), 0.0) AS effort_foreign,
       COALESCE(SUM(catch) FILTER (country = CNumber), 0.0) AS catch_own,
       COALESCE(SUM(catch) FILTER (country <> CNumber), 0.0) AS catch_foreign,
       COUNT(DISTINCT country) FILTER (country <> CNumber) AS n_foreign
FROM f JOIN z USING (Lon, Lat) WHERE CNumber <> 0 GROUP BY ALL
"""


def catch_per_effort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch beside effort per LME, country, group and sector, with catch per unit of effort."""
    return FI.catch_per_effort(
        effort(spark, data_dir), table(spark, data_dir, "catch_cells"),
        grid_cells(spark, data_dir).select("Lon", "Lat", "LME"), table(spark, data_dir, "fgroup_codes"))


CATCH_PER_EFFORT_SQL = f"""
WITH e AS (
  SELECT Year, LME, SAUP, FGroup, CASE WHEN Sector = 'I' THEN 'industrial' WHEN Sector IS NOT NULL THEN 'artisanal' END AS Sector,
         COALESCE(SUM(NomActive), 0.0) AS effort
  FROM ({EFFORT_ROWS_SQL}) r LEFT JOIN grid_cells g ON g.Lon = r.Lon AND g.Lat = r.Lat GROUP BY ALL),
c AS (
  SELECT Year, LME, CNumber AS SAUP, label AS FGroup,
         CASE WHEN Sector = 2 THEN 'artisanal' WHEN Sector IS NOT NULL THEN 'industrial' END AS Sector,
         COALESCE(SUM(catch_tot), 0.0) AS catch_tot
  FROM ({CATCH_ROWS_SQL}) r LEFT JOIN grid_cells g ON g.Lon = r.Lon AND g.Lat = r.Lat
  LEFT JOIN ({FGROUP_LABELS_SQL}) l ON l.FunctionalGrp = r.FGroup GROUP BY ALL),
k AS (SELECT Year, LME, SAUP, FGroup, Sector FROM e UNION SELECT Year, LME, SAUP, FGroup, Sector FROM c)
SELECT k.*, effort, catch_tot, CASE WHEN effort > 0 THEN catch_tot / effort END AS cpue
FROM k
LEFT JOIN e ON (e.Year, e.LME, e.SAUP, e.FGroup, e.Sector) IS NOT DISTINCT FROM (k.Year, k.LME, k.SAUP, k.FGroup, k.Sector)
LEFT JOIN c ON (c.Year, c.LME, c.SAUP, c.FGroup, c.Sector) IS NOT DISTINCT FROM (k.Year, k.LME, k.SAUP, k.FGroup, k.Sector)
"""


def catch_by_gear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch split over fishing gears by their share of the effort on the same group, since catch names no gear."""
    return FI.catch_by_gear(
        effort(spark, data_dir), table(spark, data_dir, "catch_cells"),
        grid_cells(spark, data_dir).select("Lon", "Lat", "LME"), table(spark, data_dir, "fgroup_codes"))


CATCH_BY_GEAR_SQL = f"""
WITH e AS (
  SELECT Year, LME, FGroup, CASE WHEN Sector = 'I' THEN 'industrial' WHEN Sector IS NOT NULL THEN 'artisanal' END AS Sector,
         Gear, SUM(NomActive) AS effort
  FROM ({EFFORT_ROWS_SQL}) r LEFT JOIN grid_cells g ON g.Lon = r.Lon AND g.Lat = r.Lat GROUP BY ALL HAVING SUM(NomActive) > 0),
c AS (
  SELECT Year, LME, label AS FGroup, CASE WHEN Sector = 2 THEN 'artisanal' WHEN Sector IS NOT NULL THEN 'industrial' END AS Sector,
         COALESCE(SUM(catch_tot), 0.0) AS total
  FROM ({CATCH_ROWS_SQL}) r LEFT JOIN grid_cells g ON g.Lon = r.Lon AND g.Lat = r.Lat
  LEFT JOIN ({FGROUP_LABELS_SQL}) l ON l.FunctionalGrp = r.FGroup GROUP BY ALL),
s AS (SELECT *, effort / SUM(effort) OVER (PARTITION BY Year, LME, FGroup, Sector) AS share FROM e)
SELECT c.Year, c.LME, c.FGroup, c.Sector, Gear, share, total * COALESCE(share, 1.0) AS catch_tot
FROM c LEFT JOIN s ON (s.Year, s.LME, s.FGroup, s.Sector) IS NOT DISTINCT FROM (c.Year, c.LME, c.FGroup, c.Sector)
"""


def model_region_inputs_job(spark: SparkSession, data_dir: str, first: int = 1961, last: int = 2010) -> DataFrame:
    """The yearly input table of the regional ecosystem models: climate, effort by sector and catch."""
    return FI.model_inputs(table(spark, data_dir, "climate_grid"), effort(spark, data_dir),
                           table(spark, data_dir, "catch_cells"), table(spark, data_dir, "region_mask"), first, last)


MODEL_REGION_INPUTS_SQL = f"""
WITH m AS (SELECT DISTINCT Lon, Lat, region FROM region_mask),
s AS (SELECT region, CAST(unnest(range(1961, 2011)) AS INTEGER) AS Year FROM (SELECT DISTINCT region FROM m) r),
a AS (SELECT variable, Lon, Lat, CAST(year(time) AS INTEGER) AS Year,
             AVG(value) * CASE WHEN variable = 'intpp' THEN 1036800000.0 ELSE 1 END AS v
      FROM climate_grid WHERE run = 'obsclim' AND NOT isnan(value) AND value <= 1e19 GROUP BY variable, Lon, Lat, year(time)),
w AS (SELECT region, Year,
             SUM(v * cos(radians(Lat))) FILTER (variable = 'tos') / SUM(cos(radians(Lat))) FILTER (variable = 'tos') AS tos,
             SUM(v * cos(radians(Lat))) FILTER (variable = 'intpp') / SUM(cos(radians(Lat))) FILTER (variable = 'intpp') AS intpp
      FROM a JOIN m USING (Lon, Lat) GROUP BY ALL),
e AS (SELECT region, Year, SUM(NomActive) FILTER (Sector = 'I') AS industrial, SUM(NomActive) FILTER (Sector <> 'I') AS artisanal
      FROM ({EFFORT_ROWS_SQL}) r JOIN m USING (Lon, Lat) WHERE FGroup <> 'Unknown_EEZ' GROUP BY ALL),
c AS (SELECT region, Year, SUM(catch_tot) AS catch_tot FROM ({CATCH_ROWS_SQL}) r JOIN m USING (Lon, Lat) GROUP BY ALL)
SELECT s.region, s.Year, tos, intpp, COALESCE(industrial, 0.0) AS industrial, COALESCE(artisanal, 0.0) AS artisanal,
       COALESCE(catch_tot, 0.0) AS catch_tot
FROM s LEFT JOIN w USING (region, Year) LEFT JOIN e USING (region, Year) LEFT JOIN c USING (region, Year)
"""


def resent_effort_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effort files delivered again under another path, with the effort they make totals count twice."""
    return FI.resent_files(table(spark, data_dir, "effort_cells"))


RESENT_EFFORT_FILES_SQL = """
WITH f AS (
  SELECT source_file,
         TRY_CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '[0-9]+') AS INTEGER) AS Year, regexp_extract(source_file, '[^/]*$') AS name, MIN(delivered) AS delivered, COUNT(*) AS n_rows,
         COALESCE(SUM(NomActive) FILTER (NOT isnan(NomActive)), 0.0) AS NomActive,
         list_sort(list(DISTINCT CAST((Lat, Lon, SAUP, Gear, FGroup, Sector, NomActive, EffActive, NV, P, GT) AS VARCHAR))) AS lines
  FROM effort_cells GROUP BY source_file),
g AS (SELECT *, first_value(source_file) OVER (PARTITION BY name, lines ORDER BY delivered, source_file COLLATE "C") AS original FROM f)
SELECT source_file, original, Year, delivered, n_rows, NomActive FROM g WHERE source_file <> original
"""


def clean_effort_records_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivered effort lines as one trusted table, the unusable ones set aside with a reason.

    One pass writes two tables below ``out_dir``, ``table=trusted`` and
    ``table=quarantine``. Returns the lines of both.
    """
    cleaned = FI.clean_records(table(spark, data_dir, "effort_cells"), grid_cells(spark, data_dir))
    side = F.when(F.col("reason").isNull(), "trusted").otherwise("quarantine")
    out = out_dir or work_path(spark, "clean_effort")
    cleaned.withColumn("table", side).write.mode("overwrite").partitionBy("table").parquet(out)
    return spark.read.schema(cleaned.schema).parquet(out).select(*cleaned.columns)


CLEAN_EFFORT_RECORDS_SQL = f"""
SELECT source_file, Year, Lat, Lon, SAUP, Gear, FGroup,
       COALESCE(Sector, NULLIF(regexp_extract(source_file, '/mapped_[0-9]+_([^_/]+)_[^/]*$', 1), '')) AS Sector, NomActive,
       CASE WHEN NOT EXISTS (FROM grid_cells g WHERE g.Lon = e.Lon AND g.Lat = e.Lat) THEN 'no_cell'
            WHEN NomActive IS NULL THEN 'no_effort' WHEN NomActive < 0 THEN 'negative_effort'
            WHEN FGroup = 'Unknown_EEZ' THEN 'unknown_group' END AS reason
FROM ({EFFORT_ROWS_SQL}) e WHERE source_file NOT IN (SELECT source_file FROM ({RESENT_EFFORT_FILES_SQL}) r)
"""
