"""Catch jobs: regional and model-region aggregates, releases, control totals and code checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions.columns import catch_sector_label, sum_or_zero
from tidecast.operators import aggregate as agg
from tidecast.operators.masks import attach_regions
from tidecast.plans.common import (
    CATCH_KEYED_SQL,
    CATCH_ROWS_SQL,
    CATCH_WITH_REGIONS_SQL,
    FGROUP_LABELS_SQL,
    grid_cells,
    regions,
    table,
)
from tidecast.session import work_path
from tidecast.sources.sinks import read_sorted_csv, write_csv, write_parquet
from tidecast.sources.tables import CATCH_MEASURES

CATCH_BY_REGION_COLUMNS = [
    "Year", "eez_country_name", "fao_area", "LME", "SAUP", "Country", "fgroup_code", "FGroup", "Sector",
] + CATCH_MEASURES


def catch_by_region_table(spark: SparkSession, data_dir: str, with_countries: bool = True) -> DataFrame:
    """Catch of all three supplier files summed by region, country, group, sector and year, labelled."""
    summed = agg.catch_by_region(table(spark, data_dir, "catch_cells"), regions(spark, data_dir))
    countries = table(spark, data_dir, "countries") if with_countries else None
    return agg.label_catch(summed, table(spark, data_dir, "fgroup_codes"), countries)


def catch_by_region_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regional catch with readable labels, stored as Parquet; returns the stored table."""
    result = catch_by_region_table(spark, data_dir).select(*CATCH_BY_REGION_COLUMNS)
    out = out_dir or work_path(spark, "catch_by_region")
    write_parquet(result, out)
    return spark.read.parquet(out).select(*CATCH_BY_REGION_COLUMNS)


CATCH_BY_REGION_SQL = f"""
WITH s AS (
  SELECT Year, eez_country_name, fao_area, LME, CNumber AS SAUP, FGroup AS fgroup_code, Sector,
         COALESCE(SUM(Reported), 0.0) AS Reported, COALESCE(SUM(IUU), 0.0) AS IUU,
         COALESCE(SUM(Discards), 0.0) AS Discards
  FROM ({CATCH_WITH_REGIONS_SQL}) r
  GROUP BY Year, eez_country_name, fao_area, LME, CNumber, FGroup, Sector)
SELECT s.Year, s.eez_country_name, s.fao_area, s.LME, s.SAUP, c.Country, s.fgroup_code, f.label AS FGroup,
       CASE WHEN s.Sector IS NULL THEN NULL WHEN s.Sector = 2 THEN 'artisanal' ELSE 'industrial' END AS Sector,
       s.Reported, s.IUU, s.Discards
FROM s
LEFT JOIN countries c ON c.SAUP_Country_Nbr = s.SAUP
LEFT JOIN ({FGROUP_LABELS_SQL}) f ON f.FunctionalGrp = s.fgroup_code
"""


def catch_by_model_region_table(spark: SparkSession, data_dir: str, keep_unmatched: bool = True) -> DataFrame:
    summed = agg.catch_by_model_region(
        table(spark, data_dir, "catch_cells"), table(spark, data_dir, "region_mask"), keep_unmatched
    )
    return agg.label_catch(summed, table(spark, data_dir, "fgroup_codes"))


def catch_by_model_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch by overlapping model region; a record counts once in each region holding its cell."""
    return catch_by_model_region_table(spark, data_dir).select(
        "Year", "region", "SAUP", "fgroup_code", "FGroup", "Sector", *CATCH_MEASURES
    )


CATCH_BY_MODEL_REGION_SQL = f"""
WITH s AS (
  SELECT c.Year, m.region, c.CNumber AS SAUP, c.FGroup AS fgroup_code, c.Sector,
         COALESCE(SUM(Reported), 0.0) AS Reported, COALESCE(SUM(IUU), 0.0) AS IUU,
         COALESCE(SUM(Discards), 0.0) AS Discards
  FROM ({CATCH_ROWS_SQL}) c
  LEFT JOIN (SELECT DISTINCT Lon, Lat, region FROM region_mask) m ON m.Lon = c.Lon AND m.Lat = c.Lat
  GROUP BY c.Year, m.region, c.CNumber, c.FGroup, c.Sector)
SELECT s.Year, s.region, s.SAUP, s.fgroup_code, f.label AS FGroup,
       CASE WHEN s.Sector IS NULL THEN NULL WHEN s.Sector = 2 THEN 'artisanal' ELSE 'industrial' END AS Sector,
       s.Reported, s.IUU, s.Discards
FROM s LEFT JOIN ({FGROUP_LABELS_SQL}) f ON f.FunctionalGrp = s.fgroup_code
"""

RELEASE_CATCH_COLUMNS = [
    "Year", "Sector", "fao_area", "LME", "eez_country_name", "SAUP", "FGroup", "Reported", "IUU", "Discards",
]

RELEASE_CATCH_SCHEMA = T.StructType(
    [
        T.StructField("Year", T.IntegerType()),
        T.StructField("Sector", T.StringType()),
        T.StructField("fao_area", T.IntegerType()),
        T.StructField("LME", T.IntegerType()),
        T.StructField("eez_country_name", T.StringType()),
        T.StructField("SAUP", T.IntegerType()),
        T.StructField("FGroup", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in CATCH_MEASURES]
)



def release_sort():
    """Release row order: LME, EEZ, then year, ascending with nulls last."""
    return [F.col(c).asc_nulls_last() for c in ("LME", "eez_country_name", "Year")]


def release_catch_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, last_year: int = 2004) -> DataFrame:
    """Catch release: regional catch up to ``last_year``, labelled, in release column order,
    written as CSV sorted by LME, EEZ and year (nulls last)."""
    labelled = catch_by_region_table(spark, data_dir, with_countries=False)
    release = labelled.where(F.col("Year") <= last_year).select(*RELEASE_CATCH_COLUMNS)
    out = out_dir or work_path(spark, "release_catch")
    write_csv(release, out, sort_by=release_sort())
    return read_sorted_csv(spark, out, RELEASE_CATCH_SCHEMA)


RELEASE_CATCH_SQL = f"""
WITH s AS (
  SELECT Year, eez_country_name, fao_area, LME, CNumber AS SAUP, FGroup AS fgroup_code, Sector,
         COALESCE(SUM(Reported), 0.0) AS Reported, COALESCE(SUM(IUU), 0.0) AS IUU,
         COALESCE(SUM(Discards), 0.0) AS Discards
  FROM ({CATCH_WITH_REGIONS_SQL}) r
  WHERE Year <= 2004
  GROUP BY Year, eez_country_name, fao_area, LME, CNumber, FGroup, Sector)
SELECT s.Year,
       CASE WHEN s.Sector IS NULL THEN NULL WHEN s.Sector = 2 THEN 'artisanal' ELSE 'industrial' END AS Sector,
       s.fao_area, s.LME, s.eez_country_name, s.SAUP, f.label AS FGroup, s.Reported, s.IUU, s.Discards
FROM s LEFT JOIN ({FGROUP_LABELS_SQL}) f ON f.FunctionalGrp = s.fgroup_code
ORDER BY LME NULLS LAST, eez_country_name NULLS LAST, Year NULLS LAST
"""

RELEASE_CATCH_REGIONAL_COLUMNS = ["Year", "Sector", "region", "SAUP", "FGroup"] + CATCH_MEASURES


def release_catch_regional_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regional-model catch release: catch by model region for every year, catch outside
    every region dropped, stored as Parquet."""
    release = catch_by_model_region_table(spark, data_dir, keep_unmatched=False).select(*RELEASE_CATCH_REGIONAL_COLUMNS)
    out = out_dir or work_path(spark, "release_catch_regional")
    write_parquet(release, out)
    return spark.read.parquet(out).select(*RELEASE_CATCH_REGIONAL_COLUMNS)


RELEASE_CATCH_REGIONAL_SQL = f"""
WITH s AS (
  SELECT c.Year, m.region, c.CNumber AS SAUP, c.FGroup AS fgroup_code, c.Sector,
         COALESCE(SUM(Reported), 0.0) AS Reported, COALESCE(SUM(IUU), 0.0) AS IUU,
         COALESCE(SUM(Discards), 0.0) AS Discards
  FROM ({CATCH_ROWS_SQL}) c
  JOIN (SELECT DISTINCT Lon, Lat, region FROM region_mask) m ON m.Lon = c.Lon AND m.Lat = c.Lat
  GROUP BY c.Year, m.region, c.CNumber, c.FGroup, c.Sector)
SELECT s.Year, CASE WHEN s.Sector IS NULL THEN NULL WHEN s.Sector = 2 THEN 'artisanal' ELSE 'industrial' END AS Sector,
       s.region, s.SAUP, f.label AS FGroup, s.Reported, s.IUU, s.Discards
FROM s LEFT JOIN ({FGROUP_LABELS_SQL}) f ON f.FunctionalGrp = s.fgroup_code
"""


def check_catch_controls_job(spark: SparkSession, data_dir: str, rel_tol: float = 1e-6) -> DataFrame:
    """Gridded catch per year and sector against the supplier's control totals, measure by measure."""
    catch = agg.prepare_catch(table(spark, data_dir, "catch_cells"))
    ours = (
        catch.where(F.col("Sector").isNotNull())
        .withColumn("Sector", catch_sector_label("Sector"))
        .groupBy("Year", "Sector")
        .agg(*[sum_or_zero(m).alias(m) for m in CATCH_MEASURES])
    )
    controls = table(spark, data_dir, "catch_controls")
    theirs = (
        controls.withColumn("Sector", F.lower(F.trim("Sector")))
        .groupBy("Year", "Sector")
        .agg(*[F.max(m).alias(m) for m in CATCH_MEASURES])
    )
    ours_long = ours.unpivot(["Year", "Sector"], CATCH_MEASURES, "measure", "ours")
    theirs_long = theirs.unpivot(["Year", "Sector"], CATCH_MEASURES, "measure", "theirs")
    keys = ["Year", "Sector", "measure"]
    joined = ours_long.join(theirs_long, [ours_long[k].eqNullSafe(theirs_long[k]) for k in keys], "full").select(
        *[F.coalesce(ours_long[k], theirs_long[k]).alias(k) for k in keys], "ours", "theirs"
    )
    diff = F.col("ours") - F.col("theirs")
    ok = (
        F.col("ours").isNotNull()
        & F.col("theirs").isNotNull()
        & (F.abs(diff) <= F.lit(rel_tol) * F.greatest(F.abs("ours"), F.abs("theirs")))
    )
    return joined.withColumn("diff", diff).withColumn("ok", F.coalesce(ok, F.lit(False)))


CHECK_CATCH_CONTROLS_SQL = f"""
WITH ours AS (
  SELECT Year, CASE WHEN Sector = 2 THEN 'artisanal' ELSE 'industrial' END AS Sector,
         COALESCE(SUM(Reported), 0.0) AS Reported, COALESCE(SUM(IUU), 0.0) AS IUU, COALESCE(SUM(Discards), 0.0) AS Discards
  FROM ({CATCH_ROWS_SQL}) c WHERE Sector IS NOT NULL GROUP BY ALL),
theirs AS (SELECT Year, lower(trim(Sector)) AS Sector, Reported, IUU, Discards FROM catch_controls),
ol AS (SELECT Year, Sector, 'Reported' AS measure, Reported AS v FROM ours UNION ALL
       SELECT Year, Sector, 'IUU', IUU FROM ours UNION ALL SELECT Year, Sector, 'Discards', Discards FROM ours),
tl AS (SELECT Year, Sector, 'Reported' AS measure, Reported AS v FROM theirs UNION ALL
       SELECT Year, Sector, 'IUU', IUU FROM theirs UNION ALL SELECT Year, Sector, 'Discards', Discards FROM theirs),
j AS (SELECT COALESCE(ol.Year, tl.Year) AS Year, COALESCE(ol.Sector, tl.Sector) AS Sector,
             COALESCE(ol.measure, tl.measure) AS measure, ol.v AS ours, tl.v AS theirs
      FROM ol FULL JOIN tl ON ol.Year = tl.Year AND ol.Sector = tl.Sector AND ol.measure = tl.measure)
SELECT Year, Sector, measure, ours, theirs, ours - theirs AS diff,
       COALESCE(ours IS NOT NULL AND theirs IS NOT NULL
                AND abs(ours - theirs) <= 1e-6 * greatest(abs(ours), abs(theirs)), FALSE) AS ok
FROM j
"""


def unmatched_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes found in the facts but not in the lookups, and lookup codes never used."""
    eff = table(spark, data_dir, "effort_cells").select(F.col("SAUP").alias("code"))
    cat = table(spark, data_dir, "catch_cells")
    country_facts = eff.unionByName(cat.select(F.col("CNumber").alias("code")))
    fgroup_facts = cat.select(F.col("FGroup").alias("code"))
    country_lookup = table(spark, data_dir, "countries").select(F.col("SAUP_Country_Nbr").alias("code"))
    fgroup_lookup = table(spark, data_dir, "fgroup_codes").select(F.col("FunctionalGrp").alias("code"))

    def compare(domain: str, facts: DataFrame, lookup: DataFrame) -> DataFrame:
        counts = facts.where(F.col("code").isNotNull()).groupBy("code").agg(F.count(F.lit(1)).alias("n_rows"))
        codes = lookup.where(F.col("code").isNotNull()).distinct().withColumn("in_lookup", F.lit(True))
        both = counts.join(codes, "code", "full")
        return both.where(F.col("n_rows").isNull() | F.col("in_lookup").isNull()).select(
            F.lit(domain).alias("domain"),
            F.when(F.col("in_lookup").isNull(), "facts_only").otherwise("lookup_only").alias("side"),
            F.col("code").cast("int").alias("code"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        )

    return compare("country", country_facts, country_lookup).unionByName(compare("fgroup", fgroup_facts, fgroup_lookup))


UNMATCHED_CODES_SQL = """
WITH cf AS (SELECT code, COUNT(*) AS n FROM (SELECT SAUP AS code FROM effort_cells UNION ALL
                                              SELECT CNumber FROM catch_cells) t WHERE code IS NOT NULL GROUP BY code),
cl AS (SELECT DISTINCT SAUP_Country_Nbr AS code FROM countries WHERE SAUP_Country_Nbr IS NOT NULL),
ff AS (SELECT FGroup AS code, COUNT(*) AS n FROM catch_cells WHERE FGroup IS NOT NULL GROUP BY FGroup),
fl AS (SELECT DISTINCT FunctionalGrp AS code FROM fgroup_codes WHERE FunctionalGrp IS NOT NULL)
SELECT 'country' AS domain, 'facts_only' AS side, code, n AS n_rows FROM cf WHERE code NOT IN (SELECT code FROM cl)
UNION ALL SELECT 'country', 'lookup_only', code, 0 FROM cl WHERE code NOT IN (SELECT code FROM cf)
UNION ALL SELECT 'fgroup', 'facts_only', code, n FROM ff WHERE code NOT IN (SELECT code FROM fl)
UNION ALL SELECT 'fgroup', 'lookup_only', code, 0 FROM fl WHERE code NOT IN (SELECT code FROM ff)
"""


def catch_region_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual catch (reported plus IUU) per reconstruction region key, with record counts."""
    cells = grid_cells(spark, data_dir).select("Lon", "Lat", "LME", "fao_area")
    catch = agg.catch_with_total(table(spark, data_dir, "catch_cells")).select("Year", "Lon", "Lat", "catch_tot")
    return agg.catch_region_series(attach_regions(catch, cells, "inner")).select("region_key", "Year", "catch_tot", "n_rows")


CATCH_REGION_SERIES_SQL = f"""
SELECT region_key, Year, COALESCE(SUM(catch_tot), 0.0) AS catch_tot, COUNT(*) AS n_rows
FROM ({CATCH_KEYED_SQL}) k GROUP BY region_key, Year
"""
