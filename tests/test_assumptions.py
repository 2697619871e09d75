"""Tests of the reconstruction's assumptions, fleet back-casts, cleaned records and gear splits on hand-worked rows."""

from __future__ import annotations

import os

import pytest

from tidecast.operators import fishing as FI
from tidecast.operators.assumptions import backtest_driver, compare_war_years
from tidecast.operators.backcast import backcast_fleets
from tidecast.plans.assumptions import readd_war_years_job
from tidecast.plans.fishing import clean_effort_records_job
from tidecast.session import work_path

EFFORT = "region_key string, Year int, NomActive double"
CATCH = "region_key string, Year int, catch_tot double"


def test_catch_scaled_to_the_reference_years(spark):
    effort = spark.createDataFrame([("A", 1950, 10.0), ("A", 1955, 30.0), ("A", 1960, 50.0), ("A", 1961, 0.0), ("A", 1962, 1.0),
                                    ("B", 1960, 5.0), ("C", 1950, 1.0), ("C", 1960, 5.0)], EFFORT)
    catch = spark.createDataFrame([("A", 1945, 2.0), ("A", 1955, 6.0), ("A", 1960, 8.0), ("A", 1961, 4.0), ("B", 1950, 1.0), ("B", 1960, 1.0),
                                   ("C", 1950, 0.0), ("C", 1960, 1.0)], CATCH)
    got = {tuple(r) for r in backtest_driver(effort, catch).collect()}
    # References of A: effort 20, catch 4.
    assert got == {("A", 1960, 50.0, 40.0, 0.8), ("A", 1961, 0.0, 20.0, None), ("B", 1960, 5.0, None, None), ("C", 1960, 5.0, None, None)}


def test_war_years_come_back_by_the_first_catch_year(spark):
    # EARLY starts by 1914, so both policies put catch back; MIDDLE by 1939, so one does; LATE starts after both.
    starts = {"EARLY": 1914, "MIDDLE": 1939, "LATE": 1940}
    catch = spark.createDataFrame([(key, year, 6.0) for key, first in starts.items() for year in (first, 1941, 1950, 1960)], CATCH)
    fits = spark.createDataFrame([(key, year, 2.0 if year < 1945 else 4.0) for key in starts for year in range(1861, 1961)],
                                 "region_key string, Year int, pred double")
    peaks = spark.createDataFrame([(key, 1960) for key in starts], "region_key string, peak_year int")
    effort = spark.createDataFrame([(key, 1950, 100.0) for key in starts], EFFORT)
    got = {(r.policy, r.region_key, r.Year): (r.observed, r.fitted, r.fitted_ref, r.effort_ref, r.no_add, r.re_add)
           for r in compare_war_years(effort, catch, peaks, fits).collect()}
    assert set(got) == {("exclude", "EARLY", 1914), ("partially-exclude", "EARLY", 1914), ("exclude", "EARLY", 1941),
                        ("partially-exclude", "EARLY", 1941), ("exclude", "MIDDLE", 1939), ("exclude", "MIDDLE", 1941)}
    assert set(got.values()) == {(6.0, 2.0, 4.0, 100.0, 50.0, 150.0)}


def test_a_vanishing_reference_gives_no_effort(spark):
    catch = spark.createDataFrame([("A", 1900, 1.0), ("A", 1914, 50.0)], CATCH)
    fits = spark.createDataFrame([("A", 1914, 40.0), ("A", 1950, 1e-9)], "region_key string, Year int, pred double")
    peaks = spark.createDataFrame([("A", 1960)], "region_key string, peak_year int")
    rows = compare_war_years(spark.createDataFrame([("A", 1950, 3.0)], EFFORT), catch, peaks, fits).collect()
    assert len(rows) == 2 and all(r.no_add is None and r.re_add is None and r.effort_ref == 3.0 for r in rows)


def test_war_years_of_the_tables_follow_their_references(spark, sf001):
    rows = readd_war_years_job(spark, sf001).collect()
    assert rows and len({(r.policy, r.region_key, r.Year) for r in rows}) == len(rows)
    for r in rows:
        assert 1914 <= r.Year <= 1918 or 1939 <= r.Year <= 1945
        if r.re_add is not None:
            assert r.re_add == pytest.approx(r.effort_ref * r.observed / r.fitted_ref)
            assert r.no_add == pytest.approx(r.effort_ref * r.fitted / r.fitted_ref)


FLEETS = "source string, Fleet string, Year int, effort double, common_fleet string"


def test_early_years_follow_the_global_fleet_that_explains_the_region(spark):
    rows = [("global", "trawl", y, float(y - 1950), None) for y in range(1950, 1980)]
    rows += [("global", "nets", y, float((y * 7) % 11), None) for y in range(1950, 1980)]
    rows += [("r", "F", y, 3 + 2.0 * (y - 1950) + (0.01 if y % 2 else -0.01), "trawl") for y in range(1960, 1980) if y != 1970]
    rows += [("r", "F", 1990, 7.0, None), ("r", "short", 1960, 5.0, None)]
    got = {(r.Fleet, r.Year): r for r in backcast_fleets(spark.createDataFrame(rows, FLEETS)).collect()}
    assert len(got) == 31 * 1 + 30
    assert got["F", 1950].n_models == 1 and got["F", 1950].modelled == pytest.approx(3, abs=0.1)
    assert got["F", 1970].observed is None and got["F", 1970].effort == pytest.approx(43, abs=0.1)
    assert got["F", 1961].effort == got["F", 1961].observed == 25.01
    assert got["F", 1990].modelled is None and got["F", 1990].effort == 7.0
    assert (got["short", 1951].n_models, got["short", 1951].effort, got["short", 1960].effort) == (0, None, 5.0)


def test_predictions_below_zero_become_zero_and_no_global_fleet_leaves_the_mean(spark):
    rows = [("global", "g", y, float(y - 1950), None) for y in range(1950, 1970)]
    rows += [("r", "F", y, 10.0 * (y - 1960) + 0.1 * (y % 2), None) for y in range(1960, 1970)]
    falling = {r.Year: r for r in backcast_fleets(spark.createDataFrame(rows, FLEETS)).collect()}
    assert falling[1950].modelled < -90 and falling[1950].effort == 0.0
    alone = [("r", "F", y, e, None) for y, e in ((1960, 1.0), (1961, 2.0), (1962, 3.0), (1963, 2.0), (1964, None))]
    mean = {r.Year: r for r in backcast_fleets(spark.createDataFrame(alone, FLEETS)).collect()}
    assert mean[1964].n_models == 1 and mean[1964].effort == 2.0


def test_catch_is_split_by_the_effort_of_each_gear(spark):
    cells = spark.createDataFrame([(0.25, 0.25, 7)], "Lon double, Lat double, LME int")
    effort = spark.createDataFrame(
        [(2000, 0.25, 0.25, "big,fish".replace(",", ""), "I", gear, value) for gear, value in
         (("Trawl", 20.0), ("Trawl", 10.0), ("Line", 10.0), ("Pot", None), ("Net", -5.0))],
        "Year int, Lon double, Lat double, FGroup string, Sector string, Gear string, NomActive double")
    catch = spark.createDataFrame(
        [(2000, 0.25, 0.25, 1, 1, 3.0, 1.0, 0.0), (2000, 0.25, 0.25, 1, 1, 4.0, None, 0.0), (2000, 0.25, 0.25, 1, 2, 6.0, 0.0, 0.0),
         (2000, 9.0, 9.0, 5, None, 1.0, 1.0, 0.0)],
        "Year int, Lon double, Lat double, FGroup int, Sector int, Reported double, IUU double, Discards double")
    groups = spark.createDataFrame([(1, "big, fish"), (1, "big, fish")], "FunctionalGrp int, Description string")
    got = {tuple(r) for r in FI.catch_by_gear(effort, catch, cells, groups).collect()}
    assert got == {(2000, 7, "bigfish", "industrial", "Trawl", 0.75, 3.0), (2000, 7, "bigfish", "industrial", "Line", 0.25, 1.0),
                   (2000, 7, "bigfish", "artisanal", None, None, 6.0), (2000, None, None, None, None, None, 2.0)}


RAW = ("source_file string, delivered timestamp, Lat double, Lon double, SAUP int, Gear string, FGroup string, Sector string, "
       "NomActive double, EffActive double, NV double, P double, GT double")


def test_cleaned_lines_carry_the_first_reason(spark):
    def line(path, when, lon=0.25, sector="I", effort=1.0, group="shark"):
        return (path, when, 0.25, lon, 4, "Trawl", group, sector, effort, None, 1.0, 1.0, None)

    rows = [
        line("a/y1/mapped_1990_I_4.csv", 1), line("a/y1/mapped_1990_I_4.csv", 1), line("b/mapped_1990_I_4.csv", 2),
        line("b/mapped_1991_UP_4.csv", 1, sector=None), line("b/mapped_1991_UP_4.csv", 1, effort=float("nan")),
        line("b/mapped_1991_UP_4.csv", 1, effort=-1.0, group="Unknown_EEZ"), line("b/mapped_1991_UP_4.csv", 1, group="Unknown_EEZ"),
        line("b/mapped_1991_UP_4.csv", 1, lon=0.3, effort=None),
    ]
    raw = spark.createDataFrame([(r[0], None, *r[2:]) for r in rows], RAW).drop("delivered")
    times = spark.createDataFrame([("a/y1/mapped_1990_I_4.csv", 1), ("b/mapped_1990_I_4.csv", 2), ("b/mapped_1991_UP_4.csv", 1)],
                                  "source_file string, t long").selectExpr("source_file", "timestamp_seconds(t) AS delivered")
    cells = spark.createDataFrame([(0.25, 0.25)], "Lon double, Lat double")
    got = sorted((r.source_file[0], r.Year, r.Sector, r.NomActive or 0, r.reason or "") for r in
                 FI.clean_records(raw.join(times, "source_file"), cells).collect())
    assert got == [("a", 1990, "I", 1.0, ""), ("a", 1990, "I", 1.0, ""), ("b", 1991, "I", -1.0, "negative_effort"),
                   ("b", 1991, "I", 0, "no_cell"), ("b", 1991, "I", 0, "no_effort"), ("b", 1991, "I", 1.0, "unknown_group"),
                   ("b", 1991, "UP", 1.0, "")]


def test_trusted_and_quarantined_lines_are_separate_tables(spark, odd):
    out = work_path(spark, "test-clean")
    every = clean_effort_records_job(spark, odd, out)
    trusted, quarantine = (spark.read.parquet(os.path.join(out, f"table={name}")) for name in ("trusted", "quarantine"))
    assert trusted.where("reason IS NOT NULL").count() == 0 == quarantine.where("reason IS NULL").count()
    assert trusted.count() + quarantine.count() == every.count() and quarantine.count() > 0
