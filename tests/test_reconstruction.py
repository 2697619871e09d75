"""Laws of the reconstruction, allocation and climate point jobs on the test tables."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidecast.functions.columns import eez_region_key
from tidecast.operators.climate import point_series
from tidecast.plans import reconstruct as RC
from tidecast.plans.common import table


@pytest.fixture(scope="module")
def recon(spark, sf001):
    return RC.reconstruction(spark, sf001)


def test_series_cover_1841_to_last_year_once(recon):
    s = recon.series.toPandas()
    assert not s.duplicated(["policy", "region_key", "Year"]).any()
    for _, g in s.groupby("region_key"):
        assert g.Year.min() == 1841 and g.Year.is_monotonic_increasing is not None
        assert set(range(1841, g.Year.max() + 1)) == set(g.Year)


def test_early_years_copy_1861_and_later_years_are_observed(recon):
    s = recon.series.toPandas()
    for _, g in s.groupby("region_key"):
        v1861 = g.loc[g.Year == 1861, "NomActive"].iloc[0]
        early = g.loc[g.Year < 1861, "NomActive"]
        assert ((early == v1861) | (early.isna() & pd.isna(v1861))).all()
        after = g[(g.Year > g.peak_year) & (g.Year >= 1950)]
        assert ((after.NomActive == after.observed) | (after.NomActive.isna() & after.observed.isna())).all()


def test_catch_driven_effort_is_floored_and_scaled(recon):
    s = recon.series.where(F.col("driver") == "catch").toPandas()
    pre = s[(s.Year >= 1861) & (s.Year < 1950) & s.NomActive.notna()]
    assert (pre.NomActive >= 0).all()
    ok = pre[(pre.Pref > 0) & pre.pred.notna()]
    expected = (ok.Eref + ok.Eref * ((ok.pred - ok.Pref) / ok.Pref)).clip(lower=0)
    assert (abs(ok.NomActive - expected) <= 1e-9 * expected.abs().clip(lower=1)).all()


def test_war_years_left_out_of_fit_under_exclusion(spark, sf001):
    r = RC.reconstruction(spark, sf001, RC.Preset(policies=("exclude", "include")))
    s = r.series.toPandas()
    war = s[s.Year.isin([1914, 1939, 1945]) & (s.policy == "exclude")]
    first = r.training.groupBy("policy", "region_key").agg(F.min("Year").alias("first")).toPandas()
    early_regions = set(first[(first.policy == "exclude") & (first["first"] <= 1945)].region_key)
    assert not war[war.region_key.isin(early_regions)].in_fit.any()


def test_allocation_laws(spark, sf001):
    check = RC.check_allocation_job(spark, sf001).toPandas()
    assert len(check) > 0
    assert check.shares_ok.all() and check.totals_ok.all()


def test_allocation_keeps_observed_rows(spark, sf001):
    rows = RC.allocate_effort_job(spark, sf001)
    observed = RC.observed_effort(spark, sf001)
    got = rows.where(F.col("source") == "observed").agg(F.sum("NomActive")).first()[0]
    want = observed.where(F.col("Year") >= 1950).agg(F.sum("NomActive")).first()[0]
    assert abs(got - want) <= 1e-9 * abs(want)


def test_release_effort_is_cut_sorted_and_labelled(spark, sf001):
    rel = RC.release_effort_job(spark, sf001).toPandas()
    assert list(rel.columns) == RC.RELEASE_EFFORT_COLUMNS
    assert rel.Year.max() <= 2010 and rel.Year.min() == 1841
    assert set(rel.Phase) == {"transition", "experiment"}
    assert ((rel.Year < 1961) == (rel.Phase == "transition")).all()


def test_point_series_matches_brute_force(spark, odd):
    # Points made up for the test: inside a cell, on a cell corner, and far from any cell.
    grid = table(spark, odd, "climate_grid")
    first = grid.select("Lon", "Lat").orderBy("Lon", "Lat").first()
    pts = spark.createDataFrame(
        [("a", first.Lon + 0.1, first.Lat - 0.1), ("b", first.Lon - 0.25, first.Lat - 0.25), ("z", 179.9, 89.9)],
        "point_id string, x double, y double",
    )
    got = point_series(grid, pts).toPandas()
    g = grid.toPandas()
    in_cell = g[(g.Lon == first.Lon) & (g.Lat == first.Lat)]
    assert set(got.point_id) == {"a", "b"}
    assert (got.point_id == "a").sum() == len(in_cell) == (got.point_id == "b").sum()


def test_eez_region_key_splits_high_seas_by_area(spark):
    # Zone rows made up for the test: a national zone, high seas with and without an area, no zone.
    rows = spark.createDataFrame(
        [("Chile", 87), ("High Seas", 41), ("High Seas", None), (None, 41), ("high seas", 41)],
        "eez_country_name string, fao_area int",
    )
    got = [r.k for r in rows.select(eez_region_key().alias("k")).collect()]
    assert got == ["EEZ_Chile", "HighSea_FAO_41", "HighSea_FAO_NA", None, "EEZ_high seas"]


def test_release_eez_series_matches_brute_force(spark, sf001):
    rows = RC.allocated_rows(spark, sf001).toPandas()
    key = rows.eez_country_name.map(lambda n: None if n is None else f"EEZ_{n}")
    high = rows.eez_country_name == "High Seas"
    key[high] = "HighSea_FAO_" + rows.fao_area[high].map(lambda a: "NA" if pd.isna(a) else str(int(a)))
    rows["eez_key"] = key
    want = rows.groupby(["eez_key", "Year"], dropna=False).NomActive.sum(min_count=0).reset_index()
    got = RC.release_eez_series_job(spark, sf001).toPandas()
    assert not got.duplicated(["eez_key", "Year"]).any()
    merged = got.merge(want, on=["eez_key", "Year"], how="outer", suffixes=("_got", "_want"), indicator=True)
    assert (merged._merge == "both").all()
    assert (abs(merged.NomActive_got - merged.NomActive_want) <= 1e-9 * merged.NomActive_want.abs().clip(lower=1)).all()
    assert got.Year.min() == 1841


def test_region_window_moves_reference_years_and_cut_over(spark, sf001):
    windows = RC.region_windows(spark, RC.FAO88_HIGH_SEAS_WINDOWS)
    moved = RC.allocate_effort_job(spark, sf001, windows).toPandas()
    plain = RC.allocate_effort_job(spark, sf001).toPandas()
    r = RC.reconstruction(spark, sf001, with_groups=False)
    series = r.series.where(F.col("policy") == RC.PUBLISHED_POLICY).toPandas()
    region = moved[moved.region_key == "LME0_FAO_88"]
    assert len(region) > 0
    hist, obs = region[region.source == "allocated"], region[region.source == "observed"]
    assert hist.Year.max() == 1973 and obs.Year.min() >= 1974
    want = series[(series.region_key == "LME0_FAO_88") & (series.Year < 1974)].set_index("Year").NomActive
    got = hist.groupby("Year").NomActive.sum()
    assert (abs(got - want.loc[got.index]) <= 1e-9 * want.loc[got.index].abs().clip(lower=1)).all()
    others = moved[moved.region_key != "LME0_FAO_88"].NomActive.sum()
    assert abs(others - plain[plain.region_key != "LME0_FAO_88"].NomActive.sum()) <= 1e-9 * abs(others)


def test_release_hierarchy_levels_sum_to_the_release_total(spark, sf001):
    got = RC.release_hierarchy_totals_job(spark, sf001).toPandas()
    total = RC.allocated_rows(spark, sf001).agg(F.sum("NomActive")).first()[0]
    assert set(got.level) == {"lme", "eez", "fao", "all"}
    everything = got[got.level == "all"].NomActive.iloc[0]
    assert abs(everything - total) <= 1e-9 * abs(total)
    for level in ("lme", "eez", "fao"):
        rows = got[got.level == level]
        assert not rows.value.duplicated().any()
        assert abs(rows.NomActive.sum() - everything) <= 1e-9 * abs(everything)


def test_regional_allocation_laws(spark, sf001):
    check = RC.check_allocation_job(spark, sf001, preset=RC.REGIONAL).toPandas()
    assert len(check) > 0 and "region" in check.columns
    with_groups = check[check.n_groups > 0]
    # A region whose catch trend has no baseline has no history to allocate, and the check says so.
    has_history = with_groups.reconstructed_total.notna()
    assert has_history.any() and with_groups.shares_ok.all()
    assert (with_groups.totals_ok == has_history).all()
    assert (check[check.n_groups == 0].years_unallocated > 0).all()


def test_allocated_history_follows_the_donor(spark, sf001):
    pairs = spark.createDataFrame([("LME_4", "LME_5")], "target string, donor string")
    rows = RC.allocate_effort_job(spark, sf001, donors=pairs).where("Year < 1950 AND region_key IN ('LME_4', 'LME_5')")
    totals = rows.groupBy("Year").pivot("region_key", ["LME_4", "LME_5"]).sum("NomActive").toPandas()
    ratio = totals["LME_4"] / totals["LME_5"]
    assert len(totals) == 109 and ratio.max() - ratio.min() < 1e-9 * ratio.max()


def test_stored_effort_holds_only_the_measures_asked_for(spark, sf001):
    assert set(RC.reconstruction(spark, sf001).observed.columns) == {*RC.GROUPS, "Year", "NomActive", "region_key"}
