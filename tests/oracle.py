"""Compare a Spark job's result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "effort_cells", "catch_cells", "climate_grid", "grid_cells", "eez_claims", "region_mask",
    "zone_polygons", "countries", "fgroup_codes", "catch_controls", "effort_release_prev", "effort_releases",
    "fleet_series", "zone_features", "area_codes", "mask_corrections",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_frame(sql: str, directory: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(directory, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple):
    return tuple((v is None, "" if v is None else (v if not isinstance(v, float) else round(v, 6))) for v in row)


def assert_same(spark_df, sql: str, directory: str, rel_tol: float = 1e-9, abs_tol: float = 1e-9, float_tol=None):
    """Row multisets agree; floats within a relative tolerance."""
    got_pd = spark_df.toPandas()
    want_pd = duckdb_frame(sql, directory)
    assert list(got_pd.columns) == list(want_pd.columns), (list(got_pd.columns), list(want_pd.columns))
    cols = list(got_pd.columns)
    got = sorted(_rows(got_pd, cols), key=_sort_key)
    want = sorted(_rows(want_pd, cols), key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or (a is None and b is None), (c, g, w)
                if a is not None:
                    tol = float_tol(c) if float_tol else None
                    if tol is not None:
                        assert abs(a - b) <= tol * max(1.0, abs(b)), (c, g, w)
                    else:
                        assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol), (c, g, w)
            else:
                if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
                    a, b = pd.Timestamp(a), pd.Timestamp(b)
                    if a.tzinfo is not None:
                        a = a.tz_convert(None)
                    if b.tzinfo is not None:
                        b = b.tz_convert(None)
                assert a == b, (c, g, w)
