"""Masks from raw sources on small rows made up here: corrections, coded grids and named outlines."""

from __future__ import annotations

import os

from tidecast.operators import mask_sources as MS
from tidecast.plans.mask_sources import apply_mask_corrections_job, named_zone_mask_job
from tidecast.session import work_path

GRID = "Seq long, Lon double, Lat double, LME int, Area double, fao_area int"
CORRECTIONS = "Lon double, Lat double, LME int, fao_area int, issued date"


def corrected(spark):
    grid = spark.createDataFrame(
        [(1, 0.25, 0.25, 7, 1.0, 27), (2, 0.75, 0.25, 7, 1.0, None), (3, 1.25, 0.25, 0, 1.0, 34)], GRID)
    fixes = spark.createDataFrame([
        (0.25, 0.25, 8, None, "2020-01-01"), (0.25, 0.25, 9, None, "2021-01-01"), (0.25, 0.25, None, 21, "2020-06-01"),
        (0.75, 0.25, 7, None, "2020-01-01"), (0.75, 0.25, 7, None, "2020-01-01"),
        (1.0, 0.2, None, 34, "2020-01-01"), (2.0, 0.2, None, None, "2020-01-01"),
    ], "Lon double, Lat double, LME int, fao_area int, issued string").selectExpr("Lon", "Lat", "LME", "fao_area", "cast(issued as date) issued")
    return MS.correct_mask(grid, fixes)


def test_last_issued_correction_of_each_mask_counts(spark):
    got = {(r.Lon, r.Lat): tuple(r)[2:] for r in corrected(spark).collect()}
    assert got == {
        (0.25, 0.25): (7, 27, 9, 21), (0.75, 0.25): (7, None, 7, None), (1.25, 0.25): (0, 34, 0, 34),
        (1.0, 0.2): (None, None, None, 34), (2.0, 0.2): (None, None, None, None),
    }


def test_only_effort_that_changes_its_area_is_reported(spark):
    effort = spark.createDataFrame(
        [(1990, 0.25, 0.25, 5.0), (1990, 0.25, 0.25, 5.0), (1990, 0.25, 0.25, None), (1991, 0.75, 0.25, 1.0), (1991, 1.0, 0.2, None),
         (1991, 2.0, 0.2, 3.0), (1991, 9.0, 9.0, 3.0)], "Year int, Lon double, Lat double, NomActive double")
    got = sorted(tuple(r) for r in MS.moved_effort(effort, corrected(spark)).collect())
    assert got == [(1990, 7, 27, 9, 21, 3, 10.0), (1991, None, None, None, 34, 1, 0.0)]


def test_corrected_mask_is_written_once_per_place(spark, odd):
    out = work_path(spark, "test-mask")
    assert apply_mask_corrections_job(spark, odd, out).count() > 0
    mask = spark.read.parquet(out)
    assert mask.columns == ["Lon", "Lat", "LME", "fao_area"]
    assert mask.count() == mask.select("Lon", "Lat").distinct().count() >= spark.read.parquet(os.path.join(odd, "grid_cells.parquet")).count()


def test_coded_cells_are_moved_split_and_named(spark):
    codes = spark.createDataFrame(
        [(0.5, -89.5, 1.0), (359.5, 89.5, 9.96921e36), (180.5, 0.5, None), (181.5, 0.5, float("nan")), (182.5, 0.5, 0.0), (183.5, 0.5, 2.5),
         (184.5, 0.5, 11.0)], "lon double, lat double, value double")
    rows = MS.model_area_mask(codes).collect()
    names = {(r.Lon, r.Lat): r.model_area_name for r in rows}
    assert len(rows) == len(names) == 28
    assert [names[lon, lat] for lon in (-179.75, -179.25) for lat in (-89.75, -89.25)] == ["Humboldt"] * 4
    assert (names[179.75, 89.75], names[0.25, 0.25], names[1.75, 0.75], names[2.25, 0.25], names[3.25, 0.25], names[4.25, 0.25]) == (
        "Land", "Land", "Land", "Undefine_sea", None, None)


def square(west, south, size):
    return [{"x": float(west + dx * size), "y": float(south + dy * size)} for dx, dy in ((0, 0), (1, 0), (1, 1), (0, 1))]


def test_named_zones_follow_the_last_outline(spark):
    # Outlines and names made up for the test: the joint zone has a hole, and one zone is too small for any cell.
    rows = [
        (1, 41, None, None, "x", None, None, None, [square(0, 0, 3)]),
        (2, 200, "Tor", "Lin", "Asia", "kept", "kept", None, [square(0, 0, 1.5), square(0.4, 0.4, 0.5)]),
        (3, 201, "Lin", None, "Asia", "Lin F", "", "Lin G", [square(2, 2, 1)]),
        (4, 202, "Tor", None, "Asia", "a", "b", "c", [square(0.3, 0.3, 0.1)]),
        (5, 202, "Tor", None, "Asia", "a", "b", "c", [square(50, 50, 0.1)]),
    ]
    features = spark.createDataFrame(
        rows, "feature_id long, ID_mrgd int, SOVEREIGN1 string, SOVEREIGN2 string, continent string, fao_official string, "
              "Country_FAO string, figure_name string, rings array<array<struct<x: double, y: double>>>").selectExpr("*", "'raw' nm_mrgd")
    cells = spark.createDataFrame(
        [(1 + i + 720 * j, 0.25 + i / 2, 0.25 + j / 2, 0, 1.0, 1) for i in range(6) for j in range(6)], GRID)
    # The test grid's numbers differ from the global ones; zones are found by position.
    zones = MS.named_zones(features, cells)
    got = {(r.Lon, r.Lat): (r.ID_mrgd, r.continent, r.fao_official, r.Country_FAO, r.figure_name) for r in zones.collect()}
    assert len(got) == 36
    assert got[0.25, 0.25] == (200, "Asia", "Tor", "Tor", "Tor")
    assert got[0.75, 0.75] == got[1.75, 0.25] == (0, None, "High Seas", "High Seas", "High Seas")
    assert got[2.25, 2.75] == (201, "Asia", "Lin F", "", "Lin G")
    assert [r.ID_mrgd for r in MS.lost_zone_ids(features, zones).collect()] == [202]


def test_named_zone_job_lists_lost_zones(spark, odd):
    out = work_path(spark, "test-zones")
    mask = named_zone_mask_job(spark, odd, out)
    lost = {r.ID_mrgd for r in spark.read.parquet(os.path.join(out, "lost_zones")).collect()}
    ids = {r.ID_mrgd for r in spark.read.parquet(os.path.join(odd, "zone_features.parquet")).select("ID_mrgd").collect()}
    assert lost < ids and not lost & {r.ID_mrgd for r in mask.select("ID_mrgd").collect()}
