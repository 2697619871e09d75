"""Hand-worked cases of the release comparisons and of the jobs that put effort beside catch. All rows are made up."""

from __future__ import annotations

import math

from tidecast.operators.fishing import resent_files
from tidecast.operators.releases import compare_region_totals, diff_releases, family_series, spread_over_cells

RELEASE = ("release string, Year int, Sector string, fao_area int, LME int, eez_country_name string, SAUP int, Gear string, "
           "FGroup string, NomActive double")


def _release_row(release, year, value, area=None):
    return release, year, "Industrial", area, 0, "High Seas", 1, "Trawl", "demersal", value


def test_release_differences_ignore_rounding_and_match_null_areas(spark):
    rows = spark.createDataFrame([
        _release_row("a", 1950, 10.0), _release_row("b", 1950, 10.0 + 1e-12),
        _release_row("a", 1951, 10.0), _release_row("b", 1951, 5.0), _release_row("b", 1951, 6.0),
        _release_row("a", 1952, 1.0), _release_row("b", 1953, math.nan),
        _release_row("a", 1954, None), _release_row("b", 1954, 0.0),
        _release_row("a", 1955, None), _release_row("b", 1955, math.nan),
    ], RELEASE)
    got = {r.Year: (r.change, r.old_total, r.new_total) for r in diff_releases(rows, "a", "b").collect()}
    assert got == {1951: ("revised", 10.0, 11.0), 1952: ("removed", 1.0, None), 1953: ("added", None, None),
                   1954: ("revised", None, 0.0)}
    back = {r.Year: r.change for r in diff_releases(rows, "b", "a").collect()}
    assert back == {1951: "revised", 1952: "added", 1953: "removed", 1954: "revised"}


def test_region_totals_have_every_year_and_keep_missing_values_null(spark):
    kind = "region_key string, Year int, NomActive double"
    new = spark.createDataFrame([("LME_1", 1950, 3.0), ("LME_1", 1950, 1.0), ("LME_2", 1951, None)], kind)
    old = spark.createDataFrame([("LME_1", 1950, 2.0), ("LME_3", 1951, 0.0), ("LME_1", 1951, 5.0)], kind)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in compare_region_totals(new, old, 1950, 1951).collect()}
    assert got == {
        ("LME_1", 1950): (4.0, 2.0, 2.0, 1.0), ("LME_1", 1951): (None, 5.0, None, None),
        ("LME_2", 1950): (None,) * 4, ("LME_2", 1951): (None,) * 4,
        ("LME_3", 1950): (None,) * 4, ("LME_3", 1951): (None, 0.0, None, None),
    }


def test_group_belongs_to_every_family_its_name_contains(spark):
    effort = spark.createDataFrame([("bathydemersal<30cm", 1990, None), ("Demersal", 1990, 1.0)],
                                   "FGroup string, Year int, NomActive double")
    catch = spark.createDataFrame([("benthopelagic", 1990, 2.0, math.nan, 1.0), ("benthopelagic", 1990, 1.0, None, 1.0)],
                                  "FGroup string, Year int, Reported double, IUU double, Discards double")
    got = {tuple(r)[:2]: tuple(r)[3:] for r in family_series(effort, catch, ["demersal", "pelagic", "bentho"]).collect()}
    assert got == {
        ("demersal", "bathydemersal<30cm"): (0.0, None, None, None),
        ("pelagic", "benthopelagic"): (None, 3.0, 0.0, 2.0), ("bentho", "benthopelagic"): (None, 3.0, 0.0, 2.0),
    }


def test_spread_totals_keep_their_sum_and_a_region_without_cells_its_row(spark):
    totals = spark.createDataFrame([("LME_1", "Industrial", 1900, 8.0), ("LME_2", "Industrial", 1900, 5.0)],
                                   "region_key string, Sector string, Year int, total double")
    weights = spark.createDataFrame([("LME_1", "Industrial", 0.25, 0.25, 1.0), ("LME_1", "Industrial", 0.75, 0.25, 3.0)],
                                    "region_key string, Sector string, Lon double, Lat double, weight double")
    got = {(r.region_key, r.Lon): r.NomActive for r in spread_over_cells(totals, weights).collect()}
    assert got == {("LME_1", 0.25): 2.0, ("LME_1", 0.75): 6.0, ("LME_2", None): 5.0}


def test_resent_file_has_the_same_lines_in_any_order(spark):
    rows = [
        ("x/f_1990.csv", "2020-01-02", 1.0, None), ("x/f_1990.csv", "2020-01-02", None, 1.0),
        # The same lines, one of them twice, delivered earlier: the original.
        ("y/f_1990.csv", "2020-01-01", None, 1.0), ("y/f_1990.csv", "2020-01-01", 1.0, None),
        ("y/f_1990.csv", "2020-01-01", 1.0, None),
        # Nulls in other columns, and NaN for null: no copies.
        ("z/f_1990.csv", "2020-01-03", 1.0, None), ("w/f_1990.csv", "2020-01-03", 1.0, math.nan),
    ]
    raw = spark.createDataFrame(rows, "source_file string, delivered string, NomActive double, P double")
    assert [tuple(r) for r in resent_files(raw).collect()] == [("x/f_1990.csv", "y/f_1990.csv", 1990, "2020-01-02", 2, 1.0)]
