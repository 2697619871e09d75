"""Hand-worked cases of the grid matrix, the round-trip check, the scenario comparison and the regional release.

All rows are made up.
"""

from __future__ import annotations

from types import SimpleNamespace

from tidecast.operators.reconstruct import POLICY_NAMES
from tidecast.plans import checks, reconstruct
from tidecast.plans.effort import effort_grid_matrix_job
from tidecast.sources.tables import SCHEMAS


def test_grid_matrix_places_each_cell_and_sums_repeats(spark, tmp_path):
    schema = SCHEMAS["effort_cells"]
    cells = [(1990, -179.75, 0.25, 1.0), (1990, 179.75, 0.25, 2.0), (1990, 179.75, 0.25, 3.0), (1990, 0.25, -0.25, None),
             (1990, 0.3, -0.25, 7.0), (1989, 0.25, 0.25, 100.0)]
    rows = []
    for year, lon, lat, value in cells:
        known = {"source_file": f"made_up/2020/effort_{year}.csv", "Lon": lon, "Lat": lat, "NomActive": value}
        rows.append(tuple(known.get(name) for name in schema.names))
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "effort_cells.parquet"))
    south, north = (r.asDict() for r in effort_grid_matrix_job(spark, str(tmp_path)).collect())
    assert len(north) == 2 + 720 + 1
    assert {k: v for k, v in north.items() if v is not None} == {"Year": 1990, "Lat": 0.25, "lon_-179.75": 1.0, "lon_179.75": 5.0}
    assert {k: v for k, v in south.items() if v is not None} == {"Year": 1990, "Lat": -0.25, "lon_0.25": 0.0, "off_grid": 7.0}


def test_roundtrip_check_notices_a_changed_row(spark, monkeypatch):
    table = spark.createDataFrame([(1, 2.0), (2, 3.0), (None, None)], "LME int, NomActive double")
    monkeypatch.setattr(checks, "effort_by_region_table", lambda *_: table)
    assert [(r.before, r.ok) for r in checks.check_roundtrip_job(spark, "").collect()] == [
        ("3", True), ("LME:int,NomActive:double", True), ("5.0", True), ("0", True), ("0", True)]
    # Written with one value moved between two rows: the count and the total still agree.
    moved = spark.createDataFrame([(1, 1.0), (2, 4.0), (None, None)], table.schema)
    monkeypatch.setattr(checks, "write_parquet", lambda _, out: moved.write.parquet(out))
    got = {r.check: (r.after, r.ok) for r in checks.check_roundtrip_job(spark, "").collect()}
    assert got["row_count"] == ("3", True) and got["NomActive_total"] == ("5.0", True)
    assert got["missing_rows"] == got["extra_rows"] == ("2", False)


def test_roundtrip_check_counts_both_tables_in_one_exchange_of_hashes(spark, monkeypatch):
    wide = spark.range(2000).selectExpr("cast(id as double) AS NomActive", "sha2(cast(id as string), 512) AS text")
    monkeypatch.setattr(checks, "effort_by_region_table", lambda *_: wide)
    monkeypatch.setattr(type(wide), "exceptAll", None)  # it would send every whole row through two exchanges
    assert all(r.ok for r in checks.check_roundtrip_job(spark, "").collect())


def test_scenarios_are_compared_with_partial_exclusion_up_to_the_last_year(spark, monkeypatch):
    policy = {name: key for key, name in POLICY_NAMES.items()}
    series = spark.createDataFrame([
        (policy["partial_war"], "LME_1", 1900, 6.0), (policy["partial_war"], "LME_1", 1949, 2.0),
        (policy["partial_war"], "LME_1", 1950, 99.0), (policy["no_war"], "LME_1", 1949, 4.0), (policy["war"], "LME_1", 1900, 10.0),
        (policy["partial_war"], "LME_2", 1900, 0.0), (policy["no_war"], "LME_2", 1900, 1.0),
    ], "policy string, region_key string, Year int, NomActive double")
    monkeypatch.setattr(reconstruct, "reconstruction", lambda *_, **__: SimpleNamespace(series=series))
    got = {r.region_key: tuple(r)[1:] for r in reconstruct.scenario_sensitivity_job(spark, "").collect()}
    assert got == {"LME_1": (4.0, 8.0, 10.0, -50.0, 25.0), "LME_2": (1.0, 0.0, None, None, None)}


def test_regional_release_splits_history_and_keeps_every_later_year(spark, tmp_path, monkeypatch):
    groups = {"trawl": (1, "Bottom_Trawl", "demersalLarge", "I"), "lines": (2, "Lines_Longlines", "pelagicLarge", "UP")}
    # In 1950-1960 trawls average 20 over two years and lines 60 over one, so they share the history 1 to 3.
    observed = [("North", "trawl", 1950, 30.0), ("North", "trawl", 1951, 10.0), ("North", "lines", 1950, 60.0),
                ("North", "trawl", 1961, 5.0), ("North", "lines", 2017, 1.0), ("South", "trawl", 1970, 3.0)]
    series = [("North", 1900, 8.0), ("North", 1949, 100.0), ("North", 1950, 999.0), ("South", 1900, 7.0)]
    made = SimpleNamespace(
        observed=spark.createDataFrame(
            [(region, *groups[g], year, value) for region, g, year, value in observed],
            "region string, SAUP int, Gear string, FGroup string, Sector string, Year int, NomActive double"),
        series=spark.createDataFrame([(reconstruct.PUBLISHED_POLICY, *row) for row in series],
                                     "policy string, region string, Year int, NomActive double"))
    monkeypatch.setattr(reconstruct, "reconstruction", lambda *_, **__: made)
    out = str(tmp_path / "release")
    release = reconstruct.release_effort_regional_job(spark, "", out)
    assert release.columns == reconstruct.RELEASE_EFFORT_REGIONAL_COLUMNS
    names = {values: name for name, values in groups.items()}
    got = {(r.region, names.get((r.SAUP, r.Gear, r.FGroup, r.Sector)), r.Year): (r.NomActive, r.Phase) for r in release.collect()}
    before, after = "transition", "experiment"
    assert got == {
        ("North", "trawl", 1900): (2.0, before), ("North", "lines", 1900): (6.0, before),
        ("North", "trawl", 1949): (25.0, before), ("North", "lines", 1949): (75.0, before),
        ("North", "trawl", 1950): (30.0, before), ("North", "lines", 1950): (60.0, before), ("North", "trawl", 1951): (10.0, before),
        ("North", "trawl", 1961): (5.0, after), ("North", "lines", 2017): (1.0, after), ("South", "trawl", 1970): (3.0, after),
        # South has no group in the reference years: its history stays as a row without group or effort.
        ("South", None, 1900): (None, before),
    }
    assert spark.read.parquet(out).count() == len(got)
