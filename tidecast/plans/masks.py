"""Mask and grid jobs: EEZ resolution, mask overlays and coverage, rasterizing, grids,
and the vocabularies of the effort dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import grid as G
from tidecast.operators import masks as M
from tidecast.plans.common import table
from tidecast.session import work_path
from tidecast.sources.sinks import write_parquet

CLAIM_COLUMNS = ["Lon", "Lat", "CNumber", "FAOname", "A_Code", "Admin_Country", "DISPUTED", "claim_order"]


def resolve_eez_claims_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exclusive EEZ mask: one claim per cell, undisputed first, then file order; stored as Parquet."""
    mask = M.resolve_claims(table(spark, data_dir, "eez_claims")).select(*CLAIM_COLUMNS)
    out = out_dir or work_path(spark, "resolve_eez_claims")
    write_parquet(mask, out)
    return spark.read.parquet(out).select(*CLAIM_COLUMNS)


RESOLVE_EEZ_CLAIMS_SQL = """
SELECT Lon, Lat, CNumber, FAOname, A_Code, Admin_Country, DISPUTED, claim_order FROM (
  SELECT *, row_number() OVER (PARTITION BY Lon, Lat ORDER BY DISPUTED, claim_order) AS rn
  FROM (SELECT DISTINCT * FROM eez_claims WHERE DISPUTED IS NOT NULL) d) w
WHERE rn = 1
"""


def overlay_masks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cell in any mask with its LME, FAO area and resolved EEZ side by side."""
    return M.cell_regions(table(spark, data_dir, "grid_cells"), table(spark, data_dir, "eez_claims"))


OVERLAY_MASKS_SQL = """
WITH z AS (
  SELECT Lon, Lat, FAOname AS eez_country_name FROM (
    SELECT Lon, Lat, FAOname, row_number() OVER (PARTITION BY Lon, Lat ORDER BY DISPUTED, claim_order) AS rn
    FROM eez_claims WHERE DISPUTED IS NOT NULL) w WHERE rn = 1),
c AS (SELECT Lon, Lat FROM grid_cells UNION SELECT Lon, Lat FROM eez_claims)
SELECT g.Seq, c.Lon, c.Lat, g.LME, g.fao_area, z.eez_country_name
FROM c LEFT JOIN grid_cells g ON g.Lon = c.Lon AND g.Lat = c.Lat
LEFT JOIN z ON z.Lon = c.Lon AND z.Lat = c.Lat
"""


def mask_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells counted by which of the LME, FAO and EEZ masks cover them."""
    return M.mask_coverage(table(spark, data_dir, "grid_cells"), table(spark, data_dir, "eez_claims"))


MASK_COVERAGE_SQL = """
WITH c AS (SELECT Lon, Lat FROM grid_cells UNION SELECT Lon, Lat FROM eez_claims),
e AS (SELECT DISTINCT Lon, Lat FROM eez_claims WHERE DISPUTED IS NOT NULL)
SELECT COALESCE(g.LME <> 0, FALSE) AS has_lme, COALESCE(g.fao_area IS NOT NULL, FALSE) AS has_fao,
       e.Lon IS NOT NULL AS has_eez, COUNT(*) AS n_cells
FROM c LEFT JOIN grid_cells g ON g.Lon = c.Lon AND g.Lat = c.Lat
LEFT JOIN e ON e.Lon = c.Lon AND e.Lat = c.Lat
GROUP BY ALL
"""


def claims_per_cell_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct zones and disputed claims per cell before the mask is resolved."""
    return M.claims_per_cell(table(spark, data_dir, "eez_claims"))


CLAIMS_PER_CELL_SQL = """
SELECT Lon, Lat, COUNT(DISTINCT FAOname) AS n_zones, COUNT(*) FILTER (WHERE DISPUTED) AS n_disputed
FROM (SELECT DISTINCT * FROM eez_claims) d GROUP BY Lon, Lat
"""


def dense_zone_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """EEZ zone names numbered densely from 1 in binary order."""
    return M.dense_ids(table(spark, data_dir, "eez_claims"), "FAOname", "zone_id")


DENSE_ZONE_IDS_SQL = """
SELECT FAOname, CAST(dense_rank() OVER (ORDER BY FAOname COLLATE "C") AS INTEGER) AS zone_id
FROM (SELECT DISTINCT FAOname FROM eez_claims WHERE FAOname IS NOT NULL) d
"""


def zone_country_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Administering countries of the EEZ claims with their numeric country codes, matched by name."""
    return M.zone_country_codes(table(spark, data_dir, "eez_claims"), table(spark, data_dir, "countries"))


ZONE_COUNTRY_CODES_SQL = """
WITH n AS (SELECT DISTINCT Admin_Country FROM eez_claims WHERE Admin_Country IS NOT NULL AND Admin_Country <> ''),
c AS (SELECT lower(trim(Country)) AS k, MIN(SAUP_Country_Nbr) AS SAUP_Country_Nbr FROM countries GROUP BY 1)
SELECT n.Admin_Country, c.SAUP_Country_Nbr, c.SAUP_Country_Nbr IS NOT NULL AS matched
FROM n LEFT JOIN c ON c.k = lower(trim(n.Admin_Country))
"""


def grid_from_extent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full half-degree grid over the extent of the grid table, marking cells it lacks."""
    return G.grid_from_extent(spark, table(spark, data_dir, "grid_cells"))


GRID_FROM_EXTENT_SQL = """
WITH e AS (SELECT CAST(round((MIN(Lon) + 179.75) / 0.5) AS BIGINT) AS i0, CAST(round((MAX(Lon) + 179.75) / 0.5) AS BIGINT) AS i1,
                  CAST(round((MIN(Lat) + 89.75) / 0.5) AS BIGINT) AS j0, CAST(round((MAX(Lat) + 89.75) / 0.5) AS BIGINT) AS j1
           FROM grid_cells),
l AS (SELECT i.i, j.j FROM e, range(e.i0, e.i1 + 1) i(i), range(e.j0, e.j1 + 1) j(j))
SELECT CAST(1 + 720 * j + i AS BIGINT) AS Seq, -179.75 + 0.5 * i AS Lon, -89.75 + 0.5 * j AS Lat,
       EXISTS (SELECT 1 FROM grid_cells g WHERE g.Lon = -179.75 + 0.5 * i AND g.Lat = -89.75 + 0.5 * j) AS present
FROM l
"""


def refine_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each LME mask cell split into four quarter-degree cells with the same values."""
    return G.refine_grid(table(spark, data_dir, "grid_cells"))


REFINE_GRID_SQL = """
SELECT Seq, Lon + dx AS Lon, Lat + dy AS Lat, LME, fao_area, Area / 4 AS Area
FROM grid_cells, (VALUES (-0.125), (0.125)) a(dx), (VALUES (-0.125), (0.125)) b(dy)
"""

RASTER_COLUMNS = ["layer", "Seq", "Lon", "Lat", "feature_id", "region"]


def rasterize_zones_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Region outlines to cell masks, per layer, the last feature winning overlaps;
    each layer's mask stored as Parquet."""
    raster = G.rasterize_last_wins(table(spark, data_dir, "zone_polygons"), table(spark, data_dir, "grid_cells"))
    out = out_dir or work_path(spark, "rasterize_zones")
    write_parquet(raster.select(*RASTER_COLUMNS), out, partition_by=["layer"])
    return spark.read.parquet(out).select(*RASTER_COLUMNS)


# Even-odd coverage by brute force: a centre is inside a feature when an odd number
# of its edges cross the centre's latitude to the right of it.
FEATURE_COVERAGE_SQL = """
WITH rings AS (SELECT feature_id, layer, region, unnest(rings) AS ring FROM zone_polygons),
closed AS (
  SELECT feature_id, layer, region,
         CASE WHEN len(ring) > 0 AND ring[len(ring)] <> ring[1] THEN list_append(ring, ring[1]) ELSE ring END AS ring
  FROM rings),
idx AS (SELECT feature_id, layer, region, ring, unnest(range(1, len(ring))) AS k FROM closed WHERE len(ring) >= 2),
edges AS (SELECT feature_id, layer, region, ring[k].x AS x1, ring[k].y AS y1, ring[k + 1].x AS x2, ring[k + 1].y AS y2 FROM idx)
SELECT e.feature_id, e.layer, e.region, g.Seq, g.Lon, g.Lat
FROM edges e JOIN grid_cells g ON (e.y1 > g.Lat) <> (e.y2 > g.Lat)
WHERE e.x1 + (g.Lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) > g.Lon
GROUP BY ALL HAVING COUNT(*) % 2 = 1
"""

RASTERIZE_ZONES_SQL = f"""
WITH cov AS ({FEATURE_COVERAGE_SQL})
SELECT layer, Seq, Lon, Lat, arg_max(feature_id, feature_id) AS feature_id, arg_max(region, feature_id) AS region
FROM cov GROUP BY layer, Seq, Lon, Lat
"""


def rasterize_model_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping model regions rasterized: every (cell, region) a region's feature covers."""
    polys = table(spark, data_dir, "zone_polygons").where(F.col("layer") == "model_region")
    return G.rasterize_overlapping(polys, table(spark, data_dir, "grid_cells"))


RASTERIZE_MODEL_REGIONS_SQL = f"""
WITH cov AS ({FEATURE_COVERAGE_SQL})
SELECT DISTINCT Seq, Lon, Lat, region FROM cov WHERE layer = 'model_region'
"""


def lost_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features that win no cell in their layer's mask, with the cells they would cover alone."""
    return G.lost_features(table(spark, data_dir, "zone_polygons"), table(spark, data_dir, "grid_cells"))


LOST_ZONES_SQL = f"""
WITH cov AS ({FEATURE_COVERAGE_SQL}),
win AS (SELECT DISTINCT MAX(feature_id) AS feature_id FROM cov GROUP BY layer, Seq),
alone AS (SELECT feature_id, COUNT(*) AS n FROM cov GROUP BY feature_id)
SELECT p.layer, p.feature_id, p.region, COALESCE(a.n, 0) AS n_alone
FROM zone_polygons p LEFT JOIN alone a ON a.feature_id = p.feature_id
WHERE p.feature_id NOT IN (SELECT feature_id FROM win)
"""

DOMAIN_COLUMNS = ["Gear", "FGroup", "Sector"]


def sorted_domains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct values of the effort dimensions (null last), numbered from 1 per column."""
    effort = table(spark, data_dir, "effort_cells").select(*DOMAIN_COLUMNS)
    long = effort.unpivot([], DOMAIN_COLUMNS, "column", "value").distinct()
    return M.ordered_positions(long, F.col("value").asc_nulls_last(), "position", ["column"])


SORTED_DOMAINS_SQL = """
WITH v AS (SELECT DISTINCT 'Gear' AS "column", Gear AS value FROM effort_cells
           UNION SELECT DISTINCT 'FGroup', FGroup FROM effort_cells
           UNION SELECT DISTINCT 'Sector', Sector FROM effort_cells)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY value COLLATE "C" NULLS LAST) AS INTEGER) AS position
FROM v
"""


def fleet_template_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gear and group pairs of the effort data as a fleet mapping template."""
    pairs = (
        table(spark, data_dir, "effort_cells")
        .select("Gear", "FGroup")
        .where(F.col("Gear").isNotNull() & F.col("FGroup").isNotNull())
        .distinct()
    )
    blank = F.lit(None).cast("string")
    return pairs.select(
        F.col("Gear").alias("Fleet"),
        "FGroup",
        F.concat_ws("_", "Gear", "FGroup").alias("Fleet_global"),
        blank.alias("Fleet_atl"),
        blank.alias("Fleet_mz"),
        blank.alias("Fleet_ewe"),
    )


FLEET_TEMPLATE_SQL = """
SELECT Gear AS Fleet, FGroup, Gear || '_' || FGroup AS Fleet_global,
       CAST(NULL AS VARCHAR) AS Fleet_atl, CAST(NULL AS VARCHAR) AS Fleet_mz, CAST(NULL AS VARCHAR) AS Fleet_ewe
FROM (SELECT DISTINCT Gear, FGroup FROM effort_cells WHERE Gear IS NOT NULL AND FGroup IS NOT NULL) d
"""
