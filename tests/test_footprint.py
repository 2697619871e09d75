"""Footprint classes and fishing grounds on hand-worked cells, and grounds against a plain search."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tidecast.operators import footprint as FP

EFFORT = "Year int, Lon double, Lat double, Sector string, NomActive double"
CELLS = "Seq long, Lon double, Lat double, Area double"


def test_halves_go_to_the_even_neighbour(spark):
    values = [0.5, 1.5, 2.5, 2.4999, 2.50000001, 2.499999999, -0.5, -1.5, 7.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(FP.half_even(F.col("v")).alias("r")).collect()
    assert [r.r for r in rows] == [0, 2, 2, 2, 2, 2, 0, -2, 7]


def test_magnitudes_are_exact_at_powers_of_ten(spark):
    values = [0.0, -5.0, 1.0, 9.0, 10.0, 99.0, 999.0, 1000.0, 1e6 - 1, 1e6, 1e15 - 1, 1e15]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(FP.magnitude(F.col("v")).alias("m")).collect()
    assert [r.m for r in rows] == [None, None, 0, 0, 1, 1, 2, 3, 5, 6, 14, 15]


def test_classes_count_cells_and_their_area(spark):
    cells = spark.createDataFrame([(1, 0.25, 0.25, 10.0), (2, 0.75, 0.25, 20.0), (3, 1.25, 0.25, 40.0)], CELLS)
    effort = spark.createDataFrame([
        (2000, 0.25, 0.25, "I", 6.25), (2000, 0.25, 0.25, "I", 6.25), (2000, 0.75, 0.25, "I", 99.0), (2000, 1.25, 0.25, "I", None),
        (2000, 0.25, 0.25, "UP", 3.0), (2000, 0.25, 0.25, None, 3.0), (2000, 5.0, 5.0, "I", 3.0)], EFFORT)
    got = {tuple(r) for r in FP.intensity_classes(effort, cells).select(
        "Sector", "Year", "magnitude", "n_cells", "area_km2", "NomActive").collect()}
    assert got == {("Industrial", 2000, 1, 2, 30.0, 111.0), ("Industrial", 2000, None, 1, 40.0, 0.0), ("Artisanal", 2000, 0, 1, 10.0, 3.0)}


def test_first_cell_stays_however_heavy(spark):
    fished = spark.createDataFrame(
        [("A", 5, 98.0), ("A", 6, 2.0), ("B", 1, 50.0), ("B", 2, 45.0), ("B", 3, 5.0), ("B", 4, 0.0), ("C", 8, 1.0), ("C", 7, 1.0)],
        "Sector string, Seq long, NomActive double")
    assert {(r.Sector, r.Seq) for r in FP.core_cells(fished).collect()} == {("A", 5), ("B", 1), ("B", 2), ("C", 7)}


def plain_grounds(cells):
    """Every cell's ground, by following neighbours one at a time."""
    ground = {}
    for start in sorted(cells):
        open_cells = [start]
        while open_cells:
            seq = open_cells.pop()
            if seq in ground:
                continue
            ground[seq] = start
            j, i = divmod(seq - 1, 720)
            near = {1 + y * 720 + x % 720 for y in (j - 1, j, j + 1) for x in (i - 1, i, i + 1) if 0 <= y < 360}
            open_cells += near & cells - ground.keys()
    return ground


def test_grounds_match_a_plain_search():
    rng = random.Random(3)
    for share in (0.1, 0.3, 0.45, 0.9):
        box = {1 + j * 720 + i % 720 for j in (*range(12), *range(348, 360)) for i in range(-10, 10)}
        cells = {seq for seq in box if rng.random() < share} | {1 + 5 * 720 + i for i in range(0, 720, 3)}
        seq = np.array(rng.sample(sorted(cells), len(cells)))
        assert dict(zip(seq.tolist(), FP.label_grounds(seq).tolist())) == plain_grounds(cells)
    assert FP.label_grounds(np.array([7])).tolist() == [7]


def test_a_winding_ground_is_one_ground():
    # A line that runs back and forth over the whole grid.
    cells = [1 + j * 720 + i for j in range(0, 360, 2) for i in range(1, 719)]
    cells += [1 + j * 720 + (718 if j % 4 == 1 else 1) for j in range(1, 359, 2)]
    assert set(FP.label_grounds(np.array(cells)).tolist()) == {2}


def test_grounds_join_over_the_date_line(spark):
    cells = spark.createDataFrame([(1, -179.75, -89.75, 1.0), (720, 179.75, -89.75, 2.0), (1442, -179.25, -88.75, 4.0)], CELLS)
    effort = spark.createDataFrame([(2000, -179.75, -89.75, "I", 10.0), (2001, 179.75, -89.75, "I", 10.0), (2001, -179.25, -88.75, "I", 1.0),
                                    (2001, -179.25, -88.75, "APW", 2.0)], EFFORT)
    got = {tuple(r) for r in FP.fishing_grounds(effort, cells, 1.0).collect()}
    assert got == {("Industrial", 1, 2, 3.0, 20.0), ("Industrial", 1442, 1, 4.0, 1.0), ("Artisanal", 1442, 1, 4.0, 2.0)}
