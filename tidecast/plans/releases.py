"""Release review jobs: what changed between releases, families of groups, and history on the grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import effort_sector_label, nan_to_null, region_key
from tidecast.operators import releases as RL
from tidecast.operators.aggregate import fgroup_lookup
from tidecast.operators.masks import broadcast_if_bounded
from tidecast.plans.common import EFFORT_KEYED_SQL, FGROUP_LABELS_SQL, REGION_KEY_SQL, table
from tidecast.plans.reconstruct import allocated_rows
from tidecast.plans.series import keyed_effort
from tidecast.session import work_path

FAMILIES = ("demersal", "pelagic")


def _release(spark: SparkSession, data_dir: str, name: str | None) -> DataFrame:
    """The rows of the named release, by default the newest."""
    releases = table(spark, data_dir, "effort_releases")
    names = [name] if name else RL.newest_releases(releases, 1)
    return releases.where(F.col("release").isin(names))


def diff_effort_releases_job(spark: SparkSession, data_dir: str, old: str | None = None,
                             new: str | None = None) -> DataFrame:
    """Fleet groups and years that were added, removed or revised between two releases, by default the two newest."""
    releases = table(spark, data_dir, "effort_releases")
    if not (old and new):
        names = RL.newest_releases(releases, 2)
        if len(names) < 2:
            return RL.diff_releases(releases.limit(0), "", "")
        new, old = new or names[0], old or names[1]
    return RL.diff_releases(releases, old, new)


DIFF_EFFORT_RELEASES_SQL = """
WITH t AS (
  SELECT release, Year, Sector, fao_area, LME, eez_country_name, SAUP, Gear, FGroup,
         SUM(CASE WHEN isnan(NomActive) THEN NULL ELSE NomActive END) AS total
  FROM effort_releases GROUP BY ALL),
n AS (SELECT * FROM t WHERE release = (SELECT MAX(release) FROM effort_releases)),
o AS (SELECT * FROM t WHERE release = (
        SELECT MAX(release) FROM effort_releases WHERE release < (SELECT MAX(release) FROM effort_releases))),
j AS (
  SELECT COALESCE(n.Year, o.Year) AS Year, COALESCE(n.Sector, o.Sector) AS Sector,
         COALESCE(n.fao_area, o.fao_area) AS fao_area, COALESCE(n.LME, o.LME) AS LME,
         COALESCE(n.eez_country_name, o.eez_country_name) AS eez_country_name, COALESCE(n.SAUP, o.SAUP) AS SAUP,
         COALESCE(n.Gear, o.Gear) AS Gear, COALESCE(n.FGroup, o.FGroup) AS FGroup,
         CASE WHEN o.release IS NULL THEN 'added' WHEN n.release IS NULL THEN 'removed'
              WHEN (o.total IS NULL) <> (n.total IS NULL)
                OR abs(n.total - o.total) > 1e-9 * greatest(abs(n.total), abs(o.total)) THEN 'revised' END AS change,
         o.total AS old_total, n.total AS new_total
  FROM n FULL JOIN o
    ON n.Year = o.Year AND n.Sector = o.Sector AND COALESCE(n.fao_area, -1) = COALESCE(o.fao_area, -1)
   AND n.LME = o.LME AND n.eez_country_name = o.eez_country_name AND n.SAUP = o.SAUP AND n.Gear = o.Gear
   AND n.FGroup = o.FGroup)
SELECT * FROM j WHERE change IS NOT NULL AND EXISTS (SELECT 1 FROM o)
"""


def release_region_series_versions_job(spark: SparkSession, data_dir: str, previous: str | None = None,
                                       first: int = 1841, last: int = 2010) -> DataFrame:
    """Annual totals per reconstruction region: the release made from today's tables beside a published one.

    The new totals are the allocated history, then the observed records; years without values are null.
    """
    history = allocated_rows(spark, data_dir, more=()).where(F.col("source") == "allocated").select("region_key", "Year", "NomActive")
    seen = keyed_effort(spark, data_dir).select("region_key", "Year", "NomActive").where(F.col("Year") <= last)
    new = history.join(seen.select("region_key").distinct(), "region_key", "left_semi").unionByName(seen)
    old = _release(spark, data_dir, previous).select(
        region_key().alias("region_key"), "Year", nan_to_null("NomActive").alias("NomActive"))
    return RL.compare_region_totals(new, old, first, last)


def fgroup_family_series_job(spark: SparkSession, data_dir: str, families: Sequence[str] = FAMILIES,
                             release: str | None = None) -> DataFrame:
    """Yearly effort (of a release, by default the newest) and catch of each group in the given families."""
    labels = broadcast_if_bounded(fgroup_lookup(table(spark, data_dir, "fgroup_codes")))
    catch = table(spark, data_dir, "catch_cells").withColumnRenamed("FGroup", "FunctionalGrp").join(
        labels, "FunctionalGrp").withColumnRenamed("FGroupLabel", "FGroup")
    return RL.family_series(_release(spark, data_dir, release), catch, families)


FGROUP_FAMILY_SERIES_SQL = f"""
WITH f AS (SELECT unnest(['demersal', 'pelagic']) AS family),
e AS (SELECT family, FGroup, Year, COALESCE(SUM(NomActive) FILTER (NOT isnan(NomActive)), 0.0) AS NomActive
      FROM effort_releases JOIN f ON contains(FGroup, family)
      WHERE release = (SELECT MAX(release) FROM effort_releases) GROUP BY ALL),
c AS (SELECT family, label AS FGroup, Year, COALESCE(SUM(Reported) FILTER (NOT isnan(Reported)), 0.0) AS Reported,
             COALESCE(SUM(IUU) FILTER (NOT isnan(IUU)), 0.0) AS IUU,
             COALESCE(SUM(Discards) FILTER (NOT isnan(Discards)), 0.0) AS Discards
      FROM catch_cells JOIN ({FGROUP_LABELS_SQL}) l ON l.FunctionalGrp = catch_cells.FGroup
      JOIN f ON contains(label, family) GROUP BY ALL)
SELECT family, FGroup, Year, NomActive, Reported, IUU, Discards FROM e FULL JOIN c USING (family, FGroup, Year)
"""


def gridded_effort_history_job(spark: SparkSession, data_dir: str, release: str | None = None, before: int = 1950,
                               reference: tuple[int, int] = (1950, 1960)) -> DataFrame:
    """A release's reconstructed effort spread over grid cells by each cell's effort in the reference years."""
    totals = RL.region_sector_totals(_release(spark, data_dir, release), before)
    weights = keyed_effort(spark, data_dir).where(F.col("Year").between(*reference) & F.col("Sector").isNotNull()).groupBy(
        "region_key", effort_sector_label().alias("Sector"), "Lon", "Lat").agg(F.sum("NomActive").alias("weight"))
    path = work_path(spark, "cell-weights")
    weights.where(F.col("weight") > 0).write.parquet(path)
    return RL.spread_over_cells(totals, spark.read.parquet(path))


GRIDDED_EFFORT_HISTORY_SQL = f"""
WITH t AS (
  SELECT {REGION_KEY_SQL} AS region_key, Sector, Year,
         COALESCE(SUM(NomActive) FILTER (NOT isnan(NomActive)), 0.0) AS total
  FROM effort_releases WHERE Year < 1950 AND release = (SELECT MAX(release) FROM effort_releases) GROUP BY ALL),
w AS (
  SELECT region_key, CASE WHEN Sector = 'I' THEN 'Industrial' ELSE 'Artisanal' END AS Sector, Lon, Lat,
         SUM(NomActive) AS weight
  FROM ({EFFORT_KEYED_SQL}) k WHERE Year BETWEEN 1950 AND 1960 AND Sector IS NOT NULL GROUP BY ALL HAVING weight > 0)
SELECT t.Sector, t.region_key, w.Lon, w.Lat, t.Year,
       CASE WHEN w.weight IS NULL THEN t.total
            ELSE t.total * w.weight / SUM(w.weight) OVER (PARTITION BY t.region_key, t.Sector, t.Year) END AS NomActive
FROM t LEFT JOIN w ON w.region_key = t.region_key AND w.Sector = t.Sector
"""
