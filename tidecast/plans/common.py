"""Shared pieces of the named jobs: table loading and SQL building blocks.

The SQL fragments restate, in plain SQL over the raw tables, what the Spark
jobs compute. They are the test statements the jobs are compared with; the
jobs themselves never run them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators.aggregate import prepare_effort
from tidecast.operators.masks import cell_regions, unique_cells
from tidecast.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw effort records with Year from the file name and NaN as null."""
    return prepare_effort(table(spark, data_dir, "effort_cells"))


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells unique on (Lon, Lat), cached.

    Masks are bounded by the global grid and reused by many joins; caching
    lets the size check before a broadcast and the broadcast itself, and the
    jobs of a session, read one materialized copy. Equal plans share one
    cache entry, so repeated calls add nothing; lost blocks are recomputed.
    """
    return unique_cells(table(spark, data_dir, "grid_cells")).cache()


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlaid LME, FAO and resolved EEZ masks, one row per cell, cached like :func:`grid_cells`."""
    return cell_regions(table(spark, data_dir, "grid_cells"), table(spark, data_dir, "eez_claims")).cache()


# Effort records with Year from the base file name and NaN measures as null.
EFFORT_ROWS_SQL = """
SELECT source_file, delivered,
       TRY_CAST(regexp_extract(regexp_replace(source_file, '^.*/', ''), '[0-9]+') AS INTEGER) AS Year,
       Lat, Lon, SAUP, Gear, FGroup, Sector,
       CASE WHEN isnan(NomActive) THEN NULL ELSE NomActive END AS NomActive,
       CASE WHEN isnan(EffActive) THEN NULL ELSE EffActive END AS EffActive,
       CASE WHEN isnan(NV) THEN NULL ELSE NV END AS NV,
       CASE WHEN isnan(P) THEN NULL ELSE P END AS P,
       CASE WHEN isnan(GT) THEN NULL ELSE GT END AS GT
FROM effort_cells
"""

# Catch records with NaN measures as null and catch_tot = Reported + IUU.
CATCH_ROWS_SQL = """
SELECT Seq, Lat, Lon, Year, CNumber, FGroup, Sector,
       CASE WHEN isnan(Reported) THEN NULL ELSE Reported END AS Reported,
       CASE WHEN isnan(IUU) THEN NULL ELSE IUU END AS IUU,
       CASE WHEN isnan(Discards) THEN NULL ELSE Discards END AS Discards,
       (CASE WHEN isnan(Reported) THEN NULL ELSE Reported END)
         + (CASE WHEN isnan(IUU) THEN NULL ELSE IUU END) AS catch_tot,
       source
FROM catch_cells
"""

# Winning EEZ claim per cell: null DISPUTED ignored, undisputed first, then claim order.
EEZ_MASK_SQL = """
SELECT Lon, Lat, FAOname AS eez_country_name FROM (
  SELECT Lon, Lat, FAOname,
         row_number() OVER (PARTITION BY Lon, Lat ORDER BY DISPUTED, claim_order) AS rn
  FROM eez_claims WHERE DISPUTED IS NOT NULL) w
WHERE rn = 1
"""

# Effort records with LME, FAO area and EEZ of their cell (null when none).
EFFORT_WITH_REGIONS_SQL = f"""
SELECT e.*, g.LME, g.fao_area, z.eez_country_name
FROM ({EFFORT_ROWS_SQL}) e
LEFT JOIN grid_cells g ON g.Lon = e.Lon AND g.Lat = e.Lat
LEFT JOIN ({EEZ_MASK_SQL}) z ON z.Lon = e.Lon AND z.Lat = e.Lat
"""

# Catch records with LME, FAO area and EEZ of their cell (null when none).
CATCH_WITH_REGIONS_SQL = f"""
SELECT c.*, g.LME, g.fao_area, z.eez_country_name
FROM ({CATCH_ROWS_SQL}) c
LEFT JOIN grid_cells g ON g.Lon = c.Lon AND g.Lat = c.Lat
LEFT JOIN ({EEZ_MASK_SQL}) z ON z.Lon = c.Lon AND z.Lat = c.Lat
"""

# Reconstruction region key of a row holding LME and fao_area.
REGION_KEY_SQL = (
    "CASE WHEN LME <> 0 THEN 'LME_' || CAST(LME AS VARCHAR) "
    "ELSE 'LME0_FAO_' || COALESCE(CAST(fao_area AS VARCHAR), 'NA') END"
)

# Effort records in a grid cell, outside the unknown-EEZ group, with their region key.
EFFORT_KEYED_SQL = f"""
SELECT e.*, g.LME, g.fao_area,
       CASE WHEN g.LME <> 0 THEN 'LME_' || CAST(g.LME AS VARCHAR)
            ELSE 'LME0_FAO_' || COALESCE(CAST(g.fao_area AS VARCHAR), 'NA') END AS region_key
FROM ({EFFORT_ROWS_SQL}) e
JOIN grid_cells g ON g.Lon = e.Lon AND g.Lat = e.Lat
WHERE e.FGroup IS NOT NULL AND e.FGroup <> 'Unknown_EEZ'
"""

# Catch records in a grid cell with their region key.
CATCH_KEYED_SQL = f"""
SELECT c.*, g.LME, g.fao_area,
       CASE WHEN g.LME <> 0 THEN 'LME_' || CAST(g.LME AS VARCHAR)
            ELSE 'LME0_FAO_' || COALESCE(CAST(g.fao_area AS VARCHAR), 'NA') END AS region_key
FROM ({CATCH_ROWS_SQL}) c
JOIN grid_cells g ON g.Lon = c.Lon AND g.Lat = c.Lat
"""

# Group code to label: the description without spaces and commas.
FGROUP_LABELS_SQL = """
SELECT FunctionalGrp, MIN(replace(replace(Description, ' ', ''), ',', '')) AS label
FROM fgroup_codes GROUP BY FunctionalGrp
"""
