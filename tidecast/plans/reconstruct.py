"""Reconstruction jobs: trend fits, rebuilt 1841-2017 effort, donor trends, war-policy
sensitivity, allocation over fleet groups and the effort releases.

The effort facts are scanned once per job. Jobs that allocate store the
regional aggregate of every fleet group under the session's work folder and
read both the per-region series (fits) and the per-group rows (allocation)
from it; jobs that only fit and rebuild series sum the records straight to
region and year. Small per-region tables that several steps reuse (series,
peaks, training years, fitted trends) are written once under the checkpoint
folder and read back, so the Python fit runs once and lineage stays short.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import UNKNOWN_EEZ, eez_region_key, phase_label, region_key, release_phase, sum_or_zero
from tidecast.operators import aggregate as agg
from tidecast.operators import reconstruct as R
from tidecast.operators import series as S
from tidecast.operators.masks import attach_model_regions, attach_regions
from tidecast.operators.trend import fit_trends
from tidecast.plans.common import EEZ_MASK_SQL, EFFORT_ROWS_SQL, effort, grid_cells, table
from tidecast.plans.effort import effort_by_region_table
from tidecast.plans.series import keyed_effort
from tidecast.session import work_path
from tidecast.sources.sinks import read_sorted_csv, write_csv, write_parquet
from tidecast.sources.tables import EFFORT_MEASURES

# Fleet groups of the global allocation, and of the regional-model allocation.
GROUPS = ["eez_country_name", "SAUP", "Gear", "FGroup", "Sector", "LME", "fao_area"]
REGIONAL_GROUPS = ["SAUP", "Gear", "FGroup", "Sector"]

# The published run: partial war exclusion, no re-adding of war-year catch, 1945-1955 baseline.
PUBLISHED_POLICY = "partially-exclude"

RELEASE_EFFORT_COLUMNS = ["Year", "Sector", "fao_area", "LME", "eez_country_name", "SAUP", "Gear", "FGroup",
                          "NomActive", "Phase"]
RELEASE_EFFORT_REGIONAL_COLUMNS = ["Year", "Sector", "region", "SAUP", "Gear", "FGroup", "NomActive", "Phase"]


@dataclass(frozen=True)
class Preset:
    """Settings of one reconstruction: region key, war policy, gap filling, basis sizes, and
    whether allocation keeps the history of regions with no groups in the reference years
    (as rows without groups or effort) instead of leaving it out."""

    key: str = "region_key"
    policies: tuple[str, ...] = (PUBLISHED_POLICY,)
    war_decision: str = "no-add"
    fill_gaps: bool = True
    default_k: int = 6
    keep_unshared: bool = False


GLOBAL = Preset()
REGIONAL = Preset(key="region", fill_gaps=False, keep_unshared=True)


def keep(df: DataFrame) -> DataFrame:
    """A small per-region table cut from its lineage: written once as Parquet under the
    session's checkpoint folder and read back. Unlike an unpersisted ``checkpoint()``, which
    runs its plan once to count and again to write, the plan runs once."""
    out = work_path(df.sparkSession, "kept")
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def observed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional effort aggregate of records in a grid cell, outside the unknown-EEZ group, with its region key."""
    return effort_by_region_table(spark, data_dir).where(
        F.col("LME").isNotNull() & F.col("FGroup").isNotNull() & (F.col("FGroup") != UNKNOWN_EEZ)
    ).withColumn("region_key", region_key())


def observed_effort(spark: SparkSession, data_dir: str, measures: Sequence[str] = EFFORT_MEASURES) -> DataFrame:
    """:func:`observed_rows` with some of the measures, stored once as Parquet."""
    rows = observed_rows(spark, data_dir).drop(*set(EFFORT_MEASURES).difference(measures))
    out = work_path(spark, "observed_effort")
    write_parquet(rows, out)
    return spark.read.schema(rows.schema).parquet(out)


def observed_effort_regional(spark: SparkSession, data_dir: str,
                             measures: Sequence[str] = EFFORT_MEASURES) -> DataFrame:
    """Effort by overlapping model region outside the unknown-EEZ group, some of the measures; stored once."""
    e = effort(spark, data_dir).where(F.col("FGroup").isNotNull() & (F.col("FGroup") != UNKNOWN_EEZ))
    rows = agg.effort_by_model_region(e, table(spark, data_dir, "region_mask"), keep_unmatched=False)
    rows = rows.drop(*set(EFFORT_MEASURES).difference(measures))
    out = work_path(spark, "observed_effort_regional")
    write_parquet(rows, out)
    return spark.read.schema(rows.schema).parquet(out)


def catch_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual catch (reported plus IUU) per reconstruction region."""
    cells = grid_cells(spark, data_dir).select("Lon", "Lat", "LME", "fao_area")
    c = agg.catch_with_total(table(spark, data_dir, "catch_cells"))
    keyed = attach_regions(c, cells, "inner").withColumn("region_key", region_key())
    return keyed.groupBy("region_key", "Year").agg(sum_or_zero("catch_tot").alias("catch_tot"))


def catch_series_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual catch (reported plus IUU) per overlapping model region."""
    c = agg.catch_with_total(table(spark, data_dir, "catch_cells"))
    keyed = attach_model_regions(c, table(spark, data_dir, "region_mask"), keep_unmatched=False)
    return keyed.groupBy("region", "Year").agg(sum_or_zero("catch_tot").alias("catch_tot"))


def k_table(spark: SparkSession, region_lmes: DataFrame, preset: Preset) -> DataFrame:
    """Basis size per region: from the LME of each region key under the global preset, none
    (the default) for model regions. ``region_lmes`` holds (region_key, LME)."""
    if preset.key == "region_key":
        return R.basis_sizes(region_lmes.select("region_key", "LME").distinct())
    return spark.createDataFrame([], f"{preset.key} string, k int")


def effort_region_years(spark: SparkSession, data_dir: str, preset: Preset) -> DataFrame:
    """Annual nominal effort per region straight from the records, for jobs that need only
    the per-region series: (key, LME, Year, NomActive) under the global preset, (region,
    Year, NomActive) for model regions. One map-side combined aggregate; no fleet-group rows
    are built or stored."""
    if preset.key == "region_key":
        keyed = keyed_effort(spark, data_dir)
        return keyed.groupBy("region_key", "LME", "Year").agg(sum_or_zero("NomActive").alias("NomActive"))
    e = effort(spark, data_dir).where(F.col("FGroup").isNotNull() & (F.col("FGroup") != UNKNOWN_EEZ))
    placed = attach_model_regions(e.select("Lon", "Lat", "Year", "NomActive"), table(spark, data_dir, "region_mask"),
                                  keep_unmatched=False)
    return placed.groupBy("region", "Year").agg(sum_or_zero("NomActive").alias("NomActive"))


@dataclass
class Reconstruction:
    observed: DataFrame | None
    effort_series: DataFrame
    catch_series: DataFrame
    drivers: DataFrame
    peaks: DataFrame
    training: DataFrame
    fits: DataFrame
    series: DataFrame


def reconstruction(spark: SparkSession, data_dir: str, preset: Preset = GLOBAL,
                   with_groups: bool = True, measures: Sequence[str] = ("NomActive",)) -> Reconstruction:
    """Every step of the reconstruction for ``preset``, from the observed effort to the series.

    With ``with_groups`` the observed ``measures`` of every fleet group are stored
    once (allocation reads them twice) and the per-region series is summed from
    it; without, ``observed`` is None and the series is summed from the
    records directly, which is all the fitting needs.
    """
    key = preset.key
    global_key = key == "region_key"
    catch = catch_series(spark, data_dir) if global_key else catch_series_regional(spark, data_dir)
    if with_groups:
        store = observed_effort if global_key else observed_effort_regional
        observed = store(spark, data_dir, measures)
        by_year = [key, "LME", "Year"] if global_key else [key, "Year"]
        years = observed.groupBy(*by_year).agg(sum_or_zero("NomActive").alias("NomActive"))
    else:
        observed, years = None, effort_region_years(spark, data_dir, preset)
    years = keep(years)
    e = years.select(key, "Year", "NomActive")
    c = keep(catch)
    drivers = S.choose_driver(e, c, key=key)
    ds = S.driver_series(e, c, drivers, key=key)
    peaks = keep(S.peak_years(ds, key=key))
    training = keep(S.training_years(ds, peaks, preset.policies, key=key))
    fits = keep(fit_trends(training, peaks, k_table(spark, years, preset), preset.default_k, key=key))
    series = R.reconstruct(e, c, drivers, peaks, training, fits, war_decision=preset.war_decision,
                           fill_gaps=preset.fill_gaps, key=key)
    return Reconstruction(observed, e, c, drivers, peaks, training, fits, series)


def fit_trends_job(spark: SparkSession, data_dir: str, policies: Sequence[str] = S.POLICIES) -> DataFrame:
    """Smooth log-link trend of each region's driver series under each war policy,
    predicted from 1861 to the peak year."""
    r = reconstruction(spark, data_dir, Preset(policies=tuple(policies)), with_groups=False)
    return r.fits.join(r.drivers.select("region_key", "driver"), "region_key").select(
        "policy", "region_key", "driver", "Year", "pred", "k", "edf", "n_fit", "status"
    )


SERIES_COLUMNS = ["policy", "driver", "Year", "NomActive", "observed", "catch_tot", "pred", "in_fit", "method",
                  "peak_year", "status"]


def reconstruct_effort_series_job(spark: SparkSession, data_dir: str, preset: Preset = GLOBAL) -> DataFrame:
    """Each region's annual effort from 1841, rebuilt from its catch or effort trend,
    with the years left out of the fit flagged."""
    r = reconstruction(spark, data_dir, preset, with_groups=False)
    return r.series.select(preset.key, *SERIES_COLUMNS)


def reconstruct_effort_series_regional_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual effort per overlapping model region from 1841 under the regional preset:
    partial war exclusion and no gap filling after 1949."""
    return reconstruct_effort_series_job(spark, data_dir, REGIONAL)


# The donor pair of the published run: LME 64 takes the early shape of LME 65.
DONOR_PAIRS = (("LME_64", "LME_65"),)


def borrow_donor_trend_job(spark: SparkSession, data_dir: str,
                           pairs: Sequence[tuple[str, str]] | DataFrame = DONOR_PAIRS) -> DataFrame:
    """Targets' reconstructed effort with the early-year shape of their donors, scaled to the
    target's 1945-1955 level. ``pairs`` lists (target, donor) region keys."""
    r = reconstruction(spark, data_dir, with_groups=False)
    if isinstance(pairs, DataFrame):
        pair_df = pairs.select("target", "donor")
    else:
        pair_df = spark.createDataFrame(list(pairs), "target string, donor string")
    return R.borrow_trend(r.series, pair_df).select(
        "policy", "region_key", "donor", "Year", "NomActive", "pred", "catch_tot", "in_fit", "method", "Tref", "Dref"
    )


def scenario_sensitivity_job(spark: SparkSession, data_dir: str, last_year: int = 1949) -> DataFrame:
    """Total reconstructed effort up to ``last_year`` per region under the three war policies,
    with percentage changes against partial war exclusion."""
    r = reconstruction(spark, data_dir, Preset(policies=S.POLICIES), with_groups=False)
    totals = r.series.where(F.col("Year") <= last_year).withColumn(
        "scenario", F.element_at(F.create_map(*[x for p, n in R.POLICY_NAMES.items() for x in (F.lit(p), F.lit(n))]),
                                 F.col("policy"))
    )
    wide = totals.groupBy("region_key").pivot("scenario", list(R.POLICY_NAMES.values())).agg(F.sum("NomActive"))

    def pct(col: str):
        return F.try_divide((F.col(col) - F.col("partial_war")) * 100.0, F.abs(F.col("partial_war")))

    return wide.select(
        "region_key", "no_war", "partial_war", "war",
        pct("no_war").alias("pct_no_war_vs_partial"), pct("war").alias("pct_war_vs_partial"),
    )


def allocation_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fleet group's share of its region's 1950-1960 effort, as a share of per-group means."""
    reference = observed_rows(spark, data_dir).where(F.col("Year").between(1950, 1960))
    return R.allocation_shares(reference, GROUPS).select(
        "region_key", *GROUPS, "mean_effort", "share"
    )


ALLOCATION_SHARES_SQL = f"""
WITH e AS (
  SELECT e.*, g.LME, g.fao_area, z.eez_country_name,
         CASE WHEN g.LME <> 0 THEN 'LME_' || CAST(g.LME AS VARCHAR)
              ELSE 'LME0_FAO_' || COALESCE(CAST(g.fao_area AS VARCHAR), 'NA') END AS region_key
  FROM ({EFFORT_ROWS_SQL}) e
  JOIN grid_cells g ON g.Lon = e.Lon AND g.Lat = e.Lat
  LEFT JOIN ({EEZ_MASK_SQL}) z
    ON z.Lon = e.Lon AND z.Lat = e.Lat
  WHERE e.FGroup IS NOT NULL AND e.FGroup <> 'Unknown_EEZ' AND e.Year BETWEEN 1950 AND 1960),
a AS (SELECT region_key, eez_country_name, SAUP, Gear, FGroup, Sector, LME, fao_area, Year,
             COALESCE(SUM(NomActive), 0.0) AS annual
      FROM e GROUP BY ALL),
m AS (SELECT region_key, eez_country_name, SAUP, Gear, FGroup, Sector, LME, fao_area, AVG(annual) AS mean_effort
      FROM a GROUP BY ALL)
SELECT *, CASE WHEN SUM(mean_effort) OVER (PARTITION BY region_key) <> 0
               THEN mean_effort / SUM(mean_effort) OVER (PARTITION BY region_key) END AS share
FROM m
"""


# Allocation windows of the original run that differ from the default: (region key, first and
# last reference year, first observed year). Its data held no high-seas records of FAO area 88
# before 1974, so that region took its shares from 1974-1984 and was rebuilt up to 1973.
FAO88_HIGH_SEAS_WINDOWS = (("LME0_FAO_88", 1974, 1984, 1974),)


def region_windows(spark: SparkSession, rows: Sequence[tuple[str, int, int, int]], key: str = "region_key") -> DataFrame:
    """Per-region allocation windows from (region, first, last, cut) tuples."""
    return spark.createDataFrame(list(rows), f"{key} string, first int, last int, cut int")


def allocated_rows(spark: SparkSession, data_dir: str, preset: Preset = GLOBAL,
                   shares_window: tuple[int, int] = (1950, 1960), cut_year: int = 1950,
                   windows: DataFrame | None = None, donors: DataFrame | None = None,
                   more: Sequence[str] = ("EffActive", "GT")) -> DataFrame:
    """Reconstructed totals before ``cut_year`` split over fleet groups, plus the observed rows
    from ``cut_year`` on, which also have the measures ``more``. ``windows`` (key, first, last, cut) gives regions their own
    reference years and cut-over year; ``donors`` (target, donor) gives targets the early
    shape of their donor's series."""
    r = reconstruction(spark, data_dir, preset, measures=["NomActive", *more])
    key = preset.key
    groups = GROUPS if key == "region_key" else REGIONAL_GROUPS
    shares = R.allocation_shares(r.observed, groups, *shares_window, key=key, windows=windows)
    policy_series = keep(r.series.where(F.col("policy") == preset.policies[0]))
    if donors is not None:
        policy_series = keep(R.with_borrowed(policy_series, R.borrow_trend(policy_series, donors, key=key), key))
    hist = R.allocate(policy_series, shares, groups, cut_year, key=key, windows=windows,
                      keep_unshared=preset.keep_unshared).withColumn("source", F.lit("allocated"))
    for m in more:
        hist = hist.withColumn(m, F.lit(None).cast("double"))
    observed = R.with_allocation_window(r.observed, windows, key)
    obs = observed.where(F.col("Year") >= F.coalesce("_cut", F.lit(cut_year))).select(
        key, *groups, "Year", "NomActive", *more, F.lit("observed").alias("source")
    )
    return hist.select(key, *groups, "Year", "NomActive", *more, "source").unionByName(obs)


def allocate_effort_job(spark: SparkSession, data_dir: str, windows: DataFrame | None = None,
                        donors: DataFrame | None = None) -> DataFrame:
    """Each region's reconstructed 1841-1949 totals split over fleet groups by their
    1950-1960 shares, followed by the observed records, with the four model phases.
    ``windows`` may move a region's reference years and cut-over (see
    ``FAO88_HIGH_SEAS_WINDOWS``), ``donors`` lend regions their early shape (see ``DONOR_PAIRS``)."""
    return allocated_rows(spark, data_dir, windows=windows, donors=donors).withColumn("Phase", phase_label())


def check_allocation_job(spark: SparkSession, data_dir: str, rel_tol: float = 1e-9,
                         preset: Preset = GLOBAL) -> DataFrame:
    """Per region: shares sum to one, and allocated rows sum to the reconstructed yearly totals.
    Under the regional preset the region column is ``region``; a region kept without groups
    shows as unallocated years."""
    r = reconstruction(spark, data_dir, preset)
    key = preset.key
    groups = GROUPS if key == "region_key" else REGIONAL_GROUPS
    shares = keep(R.allocation_shares(r.observed, groups, key=key))
    share_sums = shares.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum("share").alias("share_sum")
    )
    policy_series = keep(r.series.where(F.col("policy") == PUBLISHED_POLICY))
    series = policy_series.where(F.col("Year") < 1950).select(key, "Year", F.col("NomActive").alias("total"))
    allocated = R.allocate(policy_series, shares, groups, key=key, keep_unshared=preset.keep_unshared).groupBy(
        key, "Year"
    ).agg(F.sum("NomActive").alias("allocated"))
    diff = series.join(allocated, [key, "Year"], "left").withColumn(
        "rel_diff", F.abs(F.col("allocated") - F.col("total")) / F.greatest(F.abs(F.col("total")), F.lit(1e-300))
    )
    per_region = diff.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_years"),
        F.sum("total").alias("reconstructed_total"),
        F.sum("allocated").alias("allocated_total"),
        F.max("rel_diff").alias("max_rel_diff"),
        F.count_if(F.col("allocated").isNull() & F.col("total").isNotNull()).alias("years_unallocated"),
    )
    out = per_region.join(share_sums, key, "left")
    shares_ok = F.coalesce(F.abs(F.col("share_sum") - 1.0) <= 1e-9, F.lit(False))
    totals_ok = F.coalesce(F.col("max_rel_diff") <= rel_tol, F.lit(False)) & (F.col("years_unallocated") == 0)
    return out.select(
        key, F.coalesce("n_groups", F.lit(0)).alias("n_groups"), "share_sum", "n_years",
        "reconstructed_total", "allocated_total", "max_rel_diff", "years_unallocated",
        shares_ok.alias("shares_ok"), totals_ok.alias("totals_ok"),
    )


def release_eez_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual effort of the release per zone, the high seas split by FAO area.

    Runs over the allocated history and the observed years (1841-2017, no
    release cut), summing NomActive per ``eez_key`` and year: ``EEZ_<name>``
    for a national zone, ``HighSea_FAO_<area>`` for the high seas, null for
    effort in cells without a zone. Reviewing these series zone by zone shows
    breaks between the allocated and the observed years. The rows are already
    reduced to fleet groups, so the aggregate combines map-side into at most
    zones x years rows.
    """
    rows = allocated_rows(spark, data_dir, more=())
    return (
        rows.groupBy(eez_region_key().alias("eez_key"), "Year")
        .agg(sum_or_zero("NomActive").alias("NomActive"))
        .select("eez_key", "Year", "NomActive")
    )


def release_hierarchy_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nominal effort of the release (allocated history and observed years) per LME, per EEZ,
    per FAO area and overall, in one table: after allocation each grouping must still sum to
    the same total. One pass over the allocated rows with grouping sets."""
    return agg.hierarchy_totals(allocated_rows(spark, data_dir, more=()))


def _release_sort():
    return [F.col(c).asc_nulls_last() for c in ("LME", "eez_country_name", "Year")]


def release_effort_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       last_year: int = 2010) -> DataFrame:
    """Effort release: allocated historical and observed effort up to ``last_year`` with phase
    labels, in release column order, written as CSV sorted by LME, EEZ and year."""
    rows = allocated_rows(spark, data_dir, more=()).where(F.col("Year") <= last_year).withColumn(
        "Phase", release_phase("Year")
    )
    release = rows.select(*RELEASE_EFFORT_COLUMNS)
    out = out_dir or work_path(spark, "release_effort")
    write_csv(release, out, sort_by=_release_sort())
    return read_sorted_csv(spark, out, release.schema)


def release_effort_regional_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regional-model effort release: allocated and observed effort per model region with phase
    labels and no year cut, stored as Parquet."""
    rows = allocated_rows(spark, data_dir, REGIONAL, more=()).withColumn("Phase", release_phase("Year"))
    release = rows.select(*RELEASE_EFFORT_REGIONAL_COLUMNS)
    out = out_dir or work_path(spark, "release_effort_regional")
    write_parquet(release, out)
    return spark.read.parquet(out).select(*RELEASE_EFFORT_REGIONAL_COLUMNS)
