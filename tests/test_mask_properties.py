"""Mask operators against brute-force versions on random small tables with odd rows:
claims with no DISPUTED value, repeated rows, ties in file order, cells on one side only,
and names in any case, with spaces or non-ASCII letters, for the distributed ranking."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidecast.operators.masks import cell_regions, ordered_positions

CELLS = [(0.25, 0.25), (0.75, 0.25), (0.25, 0.75), (1.25, 1.25)]

grid_rows = st.lists(
    st.tuples(st.sampled_from(CELLS), st.integers(1, 50), st.integers(0, 3), st.one_of(st.none(), st.integers(20, 30))),
    max_size=6,
)
claim_rows = st.lists(
    st.tuples(st.sampled_from(CELLS), st.sampled_from(["A", "B", "C"]), st.sampled_from([True, False, None]),
              st.integers(1, 3)),
    max_size=8,
)


def brute_force(grid, claims):
    out = {}
    for cell in {c for c, *_ in grid} | {c for c, *_ in claims}:
        g = sorted((seq, lme, fao) for c, seq, lme, fao in grid if c == cell)
        valid = [(d, order, name) for c, name, d, order in claims if c == cell and d is not None]
        # Undisputed (False) sorts before disputed (True); then file order; equal keys keep the first name found.
        best = min(valid, key=lambda v: (v[0], v[1])) if valid else None
        names = {name for d, order, name in valid if best and (d, order) == best[:2]}
        out[cell] = (g[0] if g else (None, None, None), names or {None})
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(grid=grid_rows, claims=claim_rows)
def test_overlay_matches_brute_force(spark, grid, claims):
    # Tables made up for the test; Seq values are unique per grid row as in a real grid.
    grid = [(c, seq * 10 + i, lme, fao) for i, (c, seq, lme, fao) in enumerate(grid)]
    g = spark.createDataFrame([(seq, lon, lat, lme, fao, 1.0) for (lon, lat), seq, lme, fao in grid],
                              "Seq bigint, Lon double, Lat double, LME int, fao_area int, Area double")
    z = spark.createDataFrame([(lon, lat, name, d, order) for (lon, lat), name, d, order in claims],
                              "Lon double, Lat double, FAOname string, DISPUTED boolean, claim_order int")
    got = {(r.Lon, r.Lat): r for r in cell_regions(g, z).collect()}
    want = brute_force(grid, claims)
    assert set(got) == set(want)
    for cell, ((seq, lme, fao), names) in want.items():
        row = got[cell]
        assert (row.Seq, row.LME, row.fao_area) == (seq, lme, fao)
        assert row.eez_country_name in names


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), st.text("abcXYZ é/", max_size=4)), max_size=30),
    partitions=st.integers(1, 5),
)
def test_ordered_positions_match_sorted_order(spark, rows, partitions):
    # Names made up for the test, with case, spaces, non-ASCII letters, empty text and a null group.
    rows = sorted(set(rows), key=lambda r: (r[0] is None, r[0] or "", r[1]))
    df = spark.createDataFrame(rows, "grp string, name string").repartition(partitions)
    got = {(r.grp, r.name): r.pos for r in ordered_positions(df, "name", "pos", ["grp"]).collect()}
    want = {}
    for grp in {g for g, _ in rows}:
        names = sorted((n for g, n in rows if g == grp), key=lambda n: n.encode("utf-8"))
        want.update({(grp, n): i + 1 for i, n in enumerate(names)})
    assert got == want
