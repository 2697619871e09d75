"""Hand-worked cases of the operators on small rows built here, odd rows included.

Each expected value follows from the rule the operator implements, worked out by hand.
"""

from __future__ import annotations

import math

import numpy as np

from tidecast.functions.columns import decode_code, phase_label, year_from_path
from tidecast.operators import aggregate as agg
from tidecast.operators import reconstruct as R
from tidecast.operators import series as S
from tidecast.operators.climate import point_series, spinup_forcing, zonal_means
from tidecast.operators.grid import rasterize_last_wins, set_extent
from tidecast.operators.masks import FAO34_PATCH, fill_zone_names, patch_cells, resolve_claims
from tidecast.operators.trend import fit_log_spline

EFFORT_COLS = (
    "Year int, Lon double, Lat double, SAUP int, Gear string, FGroup string, Sector string, "
    "NomActive double, EffActive double, NV double, P double, GT double"
)


def test_year_comes_from_the_file_name_not_the_folder(spark):
    df = spark.createDataFrame([("/data/2022/mapped_1952_I_678.csv",)], "p string")
    assert df.select(year_from_path("p")).first()[0] == 1952


def test_undisputed_claim_wins_then_file_order(spark):
    # Claims made up for the test; cell 3 has only a claim with no DISPUTED value, cell 1 a repeated row.
    rows = [
        (1.0, 1.0, "A", True, 1), (1.0, 1.0, "B", False, 2), (1.0, 1.0, "B", False, 2),
        (2.0, 2.0, "A", True, 1), (2.0, 2.0, "B", True, 2),
        (3.0, 3.0, "C", None, 1),
    ]
    claims = spark.createDataFrame(rows, "Lon double, Lat double, FAOname string, DISPUTED boolean, claim_order int")
    got = {(r.Lon, r.Lat): r.FAOname for r in resolve_claims(claims).collect()}
    assert got == {(1.0, 1.0): "B", (2.0, 2.0): "A"}


def test_all_null_measure_sums_to_zero_and_unmatched_cell_keeps_null_regions(spark):
    effort = spark.createDataFrame(
        [(1990, 0.25, 0.25, 1, "Trawl", "demersal", "I", 4.0, 3.0, 1.0, 100.0, None),
         (1990, 0.25, 0.25, 1, "Trawl", "demersal", "I", 6.0, None, 1.0, 50.0, None),
         (1990, 9.75, 9.75, 1, "Trawl", "demersal", "I", 2.0, 2.0, 1.0, 10.0, 5.0)],
        EFFORT_COLS,
    )
    regions = spark.createDataFrame([(0.25, 0.25, 7, 27, "Zone")],
                                    "Lon double, Lat double, LME int, fao_area int, eez_country_name string")
    got = {r.LME: r for r in agg.effort_by_region(effort, regions).collect()}
    assert got[7].NomActive == 10.0 and got[7].EffActive == 3.0 and got[7].GT == 0.0
    assert got[None].NomActive == 2.0 and got[None].fao_area is None and got[None].eez_country_name is None


def test_effort_counts_once_in_each_overlapping_region(spark):
    effort = spark.createDataFrame([(2000, 0.25, 0.25, 1, "Trawl", "demersal", "I", 10.0, 1.0, 1.0, 1.0, 1.0)],
                                   EFFORT_COLS)
    # Mask made up for the test: the cell lies in two regions, one mask row repeated.
    mask = spark.createDataFrame([(0.25, 0.25, "north"), (0.25, 0.25, "east"), (0.25, 0.25, "east")],
                                 "Lon double, Lat double, region string")
    got = {r.region: r.NomActive for r in agg.effort_by_model_region(effort, mask).collect()}
    assert got == {"north": 10.0, "east": 10.0}


def test_sectors_collapse_to_industrial_and_artisanal(spark):
    keys = (2000, "Zone", 27, 7, 1, "Trawl", "demersal")
    rows = [(*keys, s, v, 1.0, 1.0) for s, v in (("I", 5.0), ("APW", 2.0), ("UP", 1.0), (None, 9.0))]
    by_region = spark.createDataFrame(
        rows, "Year int, eez_country_name string, fao_area int, LME int, SAUP int, Gear string, FGroup string, "
              "Sector string, NomActive double, NV double, P double")
    got = {r.Sector: r.NomActive for r in agg.collapse_sectors(by_region).collect()}
    assert got == {"Industrial": 5.0, "Artisanal": 3.0}


def test_peak_takes_the_earliest_of_tied_years(spark):
    series = spark.createDataFrame([("R", "effort", 1990, 5.0), ("R", "effort", 1991, 5.0), ("R", "effort", 1992, 1.0)],
                                   "region_key string, driver string, Year int, value double")
    peak = S.peak_years(series).first()
    assert peak.peak_year == 1990 and peak.n_after == 2


def test_catch_drives_from_ten_early_years(spark):
    effort = spark.createDataFrame([("A", 1950, 1.0), ("B", 1950, 1.0)], "region_key string, Year int, NomActive double")
    # Region A has catch in 9 years before 1950, B in 10 (one of them zero, one null); C has catch alone.
    catch = [("A", y, 1.0) for y in range(1940, 1949)] + [("B", y, 1.0) for y in range(1938, 1946)]
    catch += [("B", 1946, 0.0), ("B", 1947, None), ("B", 1950, 5.0), ("C", 1900, 1.0)]
    catch_df = spark.createDataFrame(catch, "region_key string, Year int, catch_tot double")
    got = {r.region_key: r.driver for r in S.choose_driver(effort, catch_df).collect()}
    assert got == {"A": "effort", "B": "catch"}


def test_partial_war_policy_removes_years_by_first_year(spark):
    rows, peaks = [], []
    for region, first in (("from1900", 1900), ("from1918", 1918), ("from1919", 1919)):
        rows += [(region, "effort", y, float(y - first + 1)) for y in range(first, 1961)]
        peaks.append((region, 1960))
    series = spark.createDataFrame(rows, "region_key string, driver string, Year int, value double")
    peak_df = spark.createDataFrame(peaks, "region_key string, peak_year int")
    kept = S.training_years(series, peak_df, ("partially-exclude",)).groupBy("region_key").count().collect()
    removed = {r.region_key: (1961 - int(r.region_key[-4:])) - r["count"] for r in kept}
    assert removed == {"from1900": 12, "from1918": 8, "from1919": 0}


def test_exponential_trend_extrapolates_back():
    years = np.arange(1950, 2001, dtype=float)
    predict, _, _, status = fit_log_spline(years, 100 * np.exp(0.05 * (years - 1950)), 6)
    assert status == "ok"
    assert math.isclose(predict(np.array([1900.0]))[0], 8.2085, rel_tol=1e-3)


def test_catch_trend_scales_baseline_effort(spark):
    effort = spark.createDataFrame([("R", y, 1000.0) for y in range(1950, 1956)],
                                   "region_key string, Year int, NomActive double")
    catch = spark.createDataFrame([("R", y, 10.0) for y in range(1900, 1961)],
                                  "region_key string, Year int, catch_tot double")
    drivers = spark.createDataFrame([("R", "catch")], "region_key string, driver string")
    peaks = spark.createDataFrame([("R", 1960, 0)], "region_key string, peak_year int, n_after bigint")
    training = spark.createDataFrame([("include", "R", y, 10.0) for y in range(1900, 1961)],
                                     "policy string, region_key string, Year int, value double")
    # Trend made up for the test: 200 over the reference years, 50 in 1900, 0 in 1901, 100 elsewhere.
    pred = {1900: 50.0, 1901: 0.0, **{y: 200.0 for y in range(1945, 1956)}}
    fits = spark.createDataFrame([("include", "R", y, pred.get(y, 100.0), "ok") for y in range(1861, 1961)],
                                 "policy string, region_key string, Year int, pred double, status string")
    out = {r.Year: r for r in R.reconstruct(effort, catch, drivers, peaks, training, fits).collect()}
    assert out[1900].Pref == 200.0 and out[1900].Eref == 1000.0
    assert out[1900].NomActive == 250.0
    assert out[1901].NomActive == 0.0
    assert out[1841].NomActive == out[1861].NomActive == 500.0
    assert out[1952].NomActive == 1000.0 and out[1956].NomActive is None


def test_missing_history_stays_missing(spark):
    # A catch peak in 1940 leaves no trend for the later years, and no effort was seen in the reference years.
    effort = spark.createDataFrame([("R", 1980, 5.0)], "region_key string, Year int, NomActive double")
    catch = spark.createDataFrame([("R", y, 10.0) for y in range(1900, 1941)], "region_key string, Year int, catch_tot double")
    drivers = spark.createDataFrame([("R", "catch")], "region_key string, driver string")
    peaks = spark.createDataFrame([("R", 1940, 0)], "region_key string, peak_year int, n_after bigint")
    training = spark.createDataFrame([("include", "R", 1900, 10.0)], "policy string, region_key string, Year int, value double")
    fits = spark.createDataFrame([("include", "R", y, 1.0, "ok") for y in range(1861, 1941)],
                                 "policy string, region_key string, Year int, pred double, status string")
    out = {r.Year: r.NomActive for r in R.reconstruct(effort, catch, drivers, peaks, training, fits).collect()}
    assert {out[y] for y in range(1841, 1950)} == {None} and out[1980] == 5.0


def test_donor_shape_scaled_to_target_level(spark):
    rows = [("p", "D", "catch", y, 80.0, None, None, "observed", 1960, "ok") for y in range(1945, 1956)]
    rows += [("p", "T", "effort", y, 400.0, None, None, "observed", 1960, "ok") for y in range(1945, 1956)]
    rows += [("p", "D", "catch", 1900, 20.0, None, 3.0, "catch trend", 1960, "ok"),
             ("p", "T", "effort", 1900, 7.0, None, 3.0, "effort trend", 1960, "ok")]
    series = spark.createDataFrame(
        rows, "policy string, region_key string, driver string, Year int, NomActive double, observed double, "
              "catch_tot double, method string, peak_year int, status string")
    pairs = spark.createDataFrame([("T", "D")], "target string, donor string")
    got = {r.Year: r for r in R.borrow_trend(series, pairs).collect()}
    assert got[1900].NomActive == 100.0 and got[1900].catch_tot is None and got[1900].method == "donor trend"
    assert got[1950].NomActive == 400.0


def test_shares_are_shares_of_means(spark):
    observed = spark.createDataFrame(
        [("R", "A", y, 10.0) for y in range(1950, 1961)] + [("R", "B", 1955, 30.0), ("R", "B", 1970, 99.0)],
        "region_key string, Gear string, Year int, NomActive double")
    shares = R.allocation_shares(observed, ["Gear"])
    assert {r.Gear: r.share for r in shares.collect()} == {"A": 0.25, "B": 0.75}
    series = spark.createDataFrame([("R", 1900, 100.0), ("R", 1950, 1.0)], "region_key string, Year int, NomActive double")
    got = {(r.Gear, r.Year): r.NomActive for r in R.allocate(series, shares, ["Gear"]).collect()}
    assert got == {("A", 1900): 25.0, ("B", 1900): 75.0}


def test_phases_of_the_model_years(spark):
    df = spark.createDataFrame([(1860,), (1861,), (1961,), (2011,)], "Year int")
    assert [r.p for r in df.select(phase_label("Year").alias("p")).collect()] == [
        "spin-up", "transition", "experiment", "validation"]


def test_square_with_hole_covers_twelve_cells(spark):
    def ring(x0, y0, x1, y1):
        return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}]

    # Outline made up for the test: the outer ring is left unclosed on purpose.
    polygons = spark.createDataFrame(
        [(1, "lme", "1", [ring(0.0, 0.0, 2.0, 2.0), ring(0.5, 0.5, 1.5, 1.5) + [{"x": 0.5, "y": 0.5}]])],
        "feature_id bigint, layer string, region string, rings array<array<struct<x:double,y:double>>>")
    centres = [(-179.75 + 0.5 * i, -89.75 + 0.5 * j) for i in range(355, 366) for j in range(175, 186)]
    cells = spark.createDataFrame(
        [(1 + 720 * round((lat + 89.75) / 0.5) + round((lon + 179.75) / 0.5), lon, lat, 1, 27, 3000.0)
         for lon, lat in centres],
        "Seq bigint, Lon double, Lat double, LME int, fao_area int, Area double")
    assert rasterize_last_wins(polygons, cells).count() == 12


def test_latitude_weighted_mean_over_all_and_valued_cells(spark):
    annual = spark.createDataFrame([("obsclim", "tos", 0.25, 0.0, 1961, 10.0), ("obsclim", "tos", 0.25, 60.0, 1961, None)],
                                   "run string, variable string, Lon double, Lat double, Year int, value double")
    cells = spark.createDataFrame([(0.25, 0.0, 1), (0.25, 60.0, 1)], "Lon double, Lat double, LME int")
    got = zonal_means(annual, cells).first()
    assert math.isclose(got.mean_all, 6.6667, rel_tol=1e-4) and math.isclose(got.mean_valid, 10.0)


def test_spinup_cycles_the_control_years(spark):
    rows = [(run, "tos", 0.25, 0.25, y, float(y)) for run in ("obsclim", "ctrlclim") for y in range(1961, 2011)]
    annual = spark.createDataFrame(rows, "run string, variable string, Lon double, Lat double, Year int, value double")
    got = {(r.run, r.Year): r.value for r in spinup_forcing(annual).collect()}
    for run in ("obsclim", "ctrlclim"):
        assert got[(run, 1841)] == 1961.0 and got[(run, 1960)] == 1980.0 and got[(run, 1861)] == 1961.0
        assert got[(run, 2010)] == 2010.0


def test_model_area_codes_decode_to_names(spark):
    df = spark.createDataFrame([(0,), (2,), (10,), (None,), (99,)], "model_area int")
    got = [r.n for r in df.select(decode_code("model_area").alias("n")).collect()]
    assert got == ["Undefine_sea", "North_Sea", "EBS_Shelf", "Land", None]


def test_patch_replaces_the_cell_and_keeps_the_rest(spark):
    mask = spark.createDataFrame([(-14.75, 12.25, None, 7), (0.25, 0.25, 27, 7)],
                                 "Lon double, Lat double, fao_area int, LME int")
    patches = spark.createDataFrame(list(FAO34_PATCH), "Lon double, Lat double, fao_area int")
    got = {(r.Lon, r.Lat): (r.fao_area, r.LME) for r in patch_cells(mask, patches).collect()}
    assert got == {(-14.75, 12.25): (34, None), (0.25, 0.25): (27, 7)}


def test_zone_names_fill_high_seas_and_joint_zones(spark):
    # Zone attributes made up for the test: high seas, a named zone, a joint regime without a figure name.
    rows = [(12, "High Seas", "France", "x", "x", "x"), (120, "Chile EEZ", "Chile", "Chile", "Chile", "Chile"),
            (130, "Joint regime", "Spain", None, None, None), (None, "Unknown", "Peru", "Peru", "Peru", "Peru")]
    zones = spark.createDataFrame(
        rows, "ID_mrgd int, nm_mrgd string, SOVEREIGN1 string, fao_official string, Country_FAO string, "
              "figure_name string")
    got = {r.nm_mrgd: r for r in fill_zone_names(zones).collect()}
    assert (got["High Seas"].ID_mrgd, got["High Seas"].Admin_Country, got["High Seas"].figure_name) == (
        0, "High Seas", "High Seas")
    assert (got["Chile EEZ"].ID_mrgd, got["Chile EEZ"].Admin_Country, got["Chile EEZ"].figure_name) == (
        120, "Chile", "Chile")
    joint = got["Joint regime"]
    assert (joint.fao_official, joint.Country_FAO, joint.figure_name, joint.Admin_Country) == ("Spain",) * 4
    assert got["Unknown"].Admin_Country is None


def test_extent_moves_coordinates_without_resampling(spark):
    cells = spark.createDataFrame([(0.25, -89.75), (359.75, 89.75)], "Lon double, Lat double")
    got = [(r.Lon, r.Lat) for r in set_extent(cells, (0, 360, -90, 90), (-180, 180, -90, 90)).collect()]
    assert got == [(-179.75, -89.75), (179.75, 89.75)]


def test_region_without_reference_groups_keeps_empty_history_on_request(spark):
    observed = spark.createDataFrame([("R", "A", 1955, 10.0)], "region string, Gear string, Year int, NomActive double")
    shares = R.allocation_shares(observed, ["Gear"], key="region")
    series = spark.createDataFrame([("R", 1900, 100.0), ("Q", 1900, 40.0), ("Q", 1901, 50.0)],
                                   "region string, Year int, NomActive double")
    dropped = R.allocate(series, shares, ["Gear"], key="region").collect()
    assert [(r.region, r.Gear, r.NomActive) for r in dropped] == [("R", "A", 100.0)]
    kept = R.allocate(series, shares, ["Gear"], key="region", keep_unshared=True).collect()
    assert sorted((r.region, r.Year, r.Gear, r.NomActive) for r in kept if r.region == "Q") == [
        ("Q", 1900, None, None), ("Q", 1901, None, None)]


def test_point_series_keeps_the_units_of_the_grid(spark):
    rows = [("obsclim", "intpp", 0.25, 0.25, 2e-7), ("obsclim", "intpp", 0.25, 0.25, float("nan")), ("obsclim", "tos", 0.25, 0.25, 1e20)]
    grid = spark.createDataFrame(rows, "run string, variable string, Lon double, Lat double, value double").selectExpr(
        "*", "date'2000-01-01' as time")
    points = spark.createDataFrame([("p", 0.1, 0.1)], "point_id string, x double, y double")
    values = [r.value for r in point_series(grid, points).collect()]
    assert sorted(values, key=lambda v: v is None) == [2e-7, None, None]
