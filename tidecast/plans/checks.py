"""Reconciliation and data-quality jobs: conservation across stages, value rules,
storage round trips, column profiles and version comparison.

Each check returns a table with the compared figures and a pass flag instead
of printing them for a person to judge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions.columns import effort_sector_label, nan_to_null, sum_or_zero
from tidecast.operators.masks import attach_regions
from tidecast.plans.common import EFFORT_ROWS_SQL, EFFORT_WITH_REGIONS_SQL, effort, grid_cells, table
from tidecast.plans.effort import effort_by_region_table
from tidecast.session import work_path
from tidecast.sources.sinks import write_parquet
from tidecast.sources.tables import CATCH_MEASURES, EFFORT_MEASURES


def within(total, expected, rel: float) -> F.Column:
    return F.abs(total - expected) <= F.lit(rel) * F.greatest(F.lit(1.0), F.abs(expected))


def check_conservation_job(spark: SparkSession, data_dir: str, rel_tol: float = 1e-9) -> DataFrame:
    """Total effort per year through the stages: raw records, regional aggregate, sector collapse."""
    raw = effort(spark, data_dir).groupBy("Year").agg(
        sum_or_zero("NomActive").alias("raw"),
        sum_or_zero(F.when(F.col("Sector").isNull(), F.col("NomActive"))).alias("null_sector"),
    )
    by_region = effort_by_region_table(spark, data_dir)
    staged = by_region.groupBy("Year").agg(
        sum_or_zero("NomActive").alias("by_region"),
        sum_or_zero(F.when(F.col("Sector").isNotNull(), F.col("NomActive"))).alias("collapsed"),
    )
    joined = raw.join(staged, "Year", "full")
    stages = F.explode(
        F.array(
            F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("total"), F.col("raw").alias("expected")),
            F.struct(F.lit("by_region").alias("stage"), F.col("by_region").alias("total"), F.col("raw").alias("expected")),
            F.struct(
                F.lit("collapsed").alias("stage"),
                F.col("collapsed").alias("total"),
                (F.col("raw") - F.col("null_sector")).alias("expected"),
            ),
        )
    ).alias("s")
    out = joined.select("Year", stages).select("Year", "s.stage", "s.total", "s.expected")
    return out.withColumn("ok", F.coalesce(within(F.col("total"), F.col("expected"), rel_tol), F.lit(False)))


CHECK_CONSERVATION_SQL = f"""
WITH raw AS (SELECT Year, COALESCE(SUM(NomActive), 0.0) AS raw,
                    COALESCE(SUM(NomActive) FILTER (WHERE Sector IS NULL), 0.0) AS null_sector
             FROM ({EFFORT_ROWS_SQL}) e GROUP BY Year),
agg AS (SELECT Year, eez_country_name, fao_area, LME, SAUP, Gear, FGroup, Sector, COALESCE(SUM(NomActive), 0.0) AS NomActive
        FROM ({EFFORT_WITH_REGIONS_SQL}) r GROUP BY ALL),
st AS (SELECT Year, SUM(NomActive) AS by_region, COALESCE(SUM(NomActive) FILTER (WHERE Sector IS NOT NULL), 0.0) AS collapsed
       FROM agg GROUP BY Year),
j AS (SELECT raw.Year, raw, null_sector, by_region, collapsed FROM raw JOIN st ON st.Year = raw.Year),
l AS (SELECT Year, 'raw' AS stage, raw AS total, raw AS expected FROM j
      UNION ALL SELECT Year, 'by_region', by_region, raw FROM j
      UNION ALL SELECT Year, 'collapsed', collapsed, raw - null_sector FROM j)
SELECT Year, stage, total, expected, abs(total - expected) <= 1e-9 * greatest(1.0, abs(expected)) AS ok FROM l
"""


def _hashed(rows: DataFrame) -> DataFrame:
    """Two 64-bit hashes for each row; the null flags tell apart rows whose nulls are in different columns."""
    parts = [*[F.col(c) for c in rows.columns], *[F.col(c).isNull() for c in rows.columns]]
    return rows.select(F.xxhash64(*parts).alias("first"), F.xxhash64(F.lit("second"), *parts).alias("second"))


def check_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report on raw effort, one row per rule, with counts and shares of all rows."""
    raw = table(spark, data_dir, "effort_cells")
    cells = grid_cells(spark, data_dir).select("Lon", "Lat", F.lit(True).alias("_in_grid"))
    with_cell = attach_regions(raw, cells)
    counts = with_cell.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ["Sector", "NomActive", "EffActive", "P", "GT"]],
        F.count_if(F.isnan("NomActive")).alias("nan_NomActive"),
        F.count_if(F.col("NomActive") < 0).alias("negative_NomActive"),
        F.count_if(F.col("_in_grid").isNull()).alias("unmatched_cell"),
    )
    repeats = (
        _hashed(raw).groupBy("first", "second").agg(F.count(F.lit(1)).alias("c"))
        .agg(F.sum("c").alias("n"), F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("repeated_row"))
    )
    rules = [
        "null_Sector", "null_NomActive", "null_EffActive", "null_P", "null_GT",
        "nan_NomActive", "negative_NomActive", "unmatched_cell",
    ]
    long = counts.unpivot(["n"], rules, "rule", "n_rows").unionByName(
        repeats.unpivot(["n"], ["repeated_row"], "rule", "n_rows")
    )
    return long.select(
        "rule",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.try_divide(F.col("n_rows").cast("double"), F.nullif(F.col("n").cast("double"), F.lit(0.0))).alias("share"),
    )


CHECK_VALUES_SQL = """
WITH c AS (
  SELECT COUNT(*) AS n,
         COUNT(*) FILTER (WHERE e.Sector IS NULL) AS null_Sector,
         COUNT(*) FILTER (WHERE e.NomActive IS NULL) AS null_NomActive,
         COUNT(*) FILTER (WHERE e.EffActive IS NULL) AS null_EffActive,
         COUNT(*) FILTER (WHERE e.P IS NULL) AS null_P,
         COUNT(*) FILTER (WHERE e.GT IS NULL) AS null_GT,
         COUNT(*) FILTER (WHERE isnan(e.NomActive)) AS nan_NomActive,
         COUNT(*) FILTER (WHERE e.NomActive < 0) AS negative_NomActive,
         COUNT(*) FILTER (WHERE g.Seq IS NULL) AS unmatched_cell
  FROM effort_cells e LEFT JOIN grid_cells g ON g.Lon = e.Lon AND g.Lat = e.Lat),
r AS (SELECT COALESCE(SUM(k - 1), 0) AS repeated_row FROM (SELECT COUNT(*) AS k FROM effort_cells
  GROUP BY source_file, delivered, Lat, Lon, SAUP, Gear, FGroup, Sector, NomActive, EffActive, NV, P, GT) t),
w AS (SELECT * FROM c, r)
SELECT rule, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_rows AS DOUBLE) / n AS share FROM (
  SELECT n, 'null_Sector' AS rule, null_Sector AS n_rows FROM w UNION ALL
  SELECT n, 'null_NomActive', null_NomActive FROM w UNION ALL
  SELECT n, 'null_EffActive', null_EffActive FROM w UNION ALL
  SELECT n, 'null_P', null_P FROM w UNION ALL
  SELECT n, 'null_GT', null_GT FROM w UNION ALL
  SELECT n, 'nan_NomActive', nan_NomActive FROM w UNION ALL
  SELECT n, 'negative_NomActive', negative_NomActive FROM w UNION ALL
  SELECT n, 'unmatched_cell', unmatched_cell FROM w UNION ALL
  SELECT n, 'repeated_row', repeated_row FROM w) t
"""


def check_roundtrip_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, rel_tol: float = 1e-9) -> DataFrame:
    """Write the regional effort aggregate, read it back, and compare rows, columns and totals."""
    # Kept while the check runs so that the comparisons reuse the written rows
    # instead of recomputing the aggregate; lost blocks are recomputed from lineage.
    written = effort_by_region_table(spark, data_dir).persist()
    out = out_dir or work_path(spark, "check_roundtrip")
    write_parquet(written, out)
    after = spark.read.parquet(out)
    n_before, total_before = written.agg(F.count(F.lit(1)), F.sum("NomActive")).first()
    n_after, total_after = after.agg(F.count(F.lit(1)), F.sum("NomActive")).first()
    # One pass counts the rows of both tables against each other.
    counted = _hashed(written).withColumn("n", F.lit(1)).union(
        _hashed(after.select(*written.columns)).withColumn("n", F.lit(-1))
    )
    surplus = counted.groupBy("first", "second").agg(F.sum("n").alias("n"))
    missing, extra = surplus.agg(
        F.coalesce(F.sum(F.greatest("n", F.lit(0))), F.lit(0)), F.coalesce(F.sum(F.greatest(-F.col("n"), F.lit(0))), F.lit(0))
    ).first()
    schema_before = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in written.schema.fields)
    schema_after = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in after.schema.fields)
    written.unpersist()
    close = abs((total_before or 0.0) - (total_after or 0.0)) <= rel_tol * max(1.0, abs(total_before or 0.0))
    rows = [
        ("row_count", str(n_before), str(n_after), n_before == n_after),
        ("column_names", schema_before, schema_after, schema_before == schema_after),
        ("NomActive_total", repr(total_before), repr(total_after), bool(close)),
        ("missing_rows", "0", str(missing), missing == 0),
        ("extra_rows", "0", str(extra), extra == 0),
    ]
    schema = T.StructType(
        [
            T.StructField("check", T.StringType()),
            T.StructField("before", T.StringType()),
            T.StructField("after", T.StringType()),
            T.StructField("ok", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls (NaN included), minimum, maximum, mean and sample deviation of each measure."""

    def profile(name: str, df: DataFrame, columns: list[str]) -> DataFrame:
        stats = []
        for c in columns:
            v = nan_to_null(c)
            stats.append(
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(c).alias("column"),
                    F.count(F.lit(1)).alias("n"),
                    F.count_if(v.isNull()).alias("n_null"),
                    F.min(v).alias("min"),
                    F.max(v).alias("max"),
                    F.avg(v).alias("mean"),
                    F.stddev_samp(v).alias("sd"),
                )
            )
        return df.agg(F.array(*stats).alias("p")).select(F.explode("p").alias("p")).select("p.*")

    e = profile("effort_cells", table(spark, data_dir, "effort_cells"), EFFORT_MEASURES)
    c = profile("catch_cells", table(spark, data_dir, "catch_cells"), CATCH_MEASURES)
    return e.unionByName(c)


def _profile_sql(tbl: str, c: str) -> str:
    v = f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"
    return (
        f"SELECT '{tbl}' AS table_name, '{c}' AS \"column\", COUNT(*) AS n, COUNT(*) FILTER (WHERE {v} IS NULL) AS n_null, "
        f"MIN({v}) AS min, MAX({v}) AS max, AVG({v}) AS mean, STDDEV_SAMP({v}) AS sd FROM {tbl}"
    )


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    [_profile_sql("effort_cells", c) for c in EFFORT_MEASURES] + [_profile_sql("catch_cells", c) for c in CATCH_MEASURES]
)


def compare_effort_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New nominal effort beside the previous release by year, LME, group and sector."""
    keys = ["Year", "LME", "FGroup", "Sector"]
    cells = grid_cells(spark, data_dir).select("Lon", "Lat", "LME")
    new = (
        attach_regions(effort(spark, data_dir).where(F.col("Sector").isNotNull()), cells)
        .withColumn("Sector", effort_sector_label("Sector"))
        .groupBy(*keys)
        .agg(sum_or_zero("NomActive").alias("new_total"))
    )
    prev = table(spark, data_dir, "effort_release_prev").where(F.col("idx") != 0)
    old = prev.groupBy(*keys).agg(sum_or_zero("NomActive").alias("old_total"))
    old = old.select(*[F.col(k).alias(f"o_{k}") for k in keys], "old_total")
    joined = new.join(old, [F.col(k).eqNullSafe(F.col(f"o_{k}")) for k in keys], "full")
    diff = F.col("new_total") - F.col("old_total")
    return joined.select(
        *[F.coalesce(F.col(k), F.col(f"o_{k}")).alias(k) for k in keys],
        "new_total",
        "old_total",
        diff.alias("diff"),
        F.try_divide(diff, F.nullif(F.col("old_total"), F.lit(0.0))).alias("rel_diff"),
    )


COMPARE_EFFORT_VERSIONS_SQL = f"""
WITH n AS (
  SELECT e.Year, g.LME, e.FGroup, CASE WHEN e.Sector = 'I' THEN 'Industrial' ELSE 'Artisanal' END AS Sector,
         COALESCE(SUM(e.NomActive), 0.0) AS new_total
  FROM ({EFFORT_ROWS_SQL}) e LEFT JOIN grid_cells g ON g.Lon = e.Lon AND g.Lat = e.Lat
  WHERE e.Sector IS NOT NULL GROUP BY ALL),
o AS (SELECT Year, LME, FGroup, Sector, COALESCE(SUM(CASE WHEN isnan(NomActive) THEN NULL ELSE NomActive END), 0.0) AS old_total
      FROM effort_release_prev WHERE idx <> 0 GROUP BY ALL)
SELECT COALESCE(n.Year, o.Year) AS Year, COALESCE(n.LME, o.LME) AS LME, COALESCE(n.FGroup, o.FGroup) AS FGroup,
       COALESCE(n.Sector, o.Sector) AS Sector, n.new_total, o.old_total, n.new_total - o.old_total AS diff,
       CASE WHEN o.old_total = 0 THEN NULL ELSE (n.new_total - o.old_total) / o.old_total END AS rel_diff
FROM n FULL JOIN o ON n.Year IS NOT DISTINCT FROM o.Year AND n.LME IS NOT DISTINCT FROM o.LME
  AND n.FGroup IS NOT DISTINCT FROM o.FGroup AND n.Sector IS NOT DISTINCT FROM o.Sector
"""
