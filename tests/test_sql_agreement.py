"""Each job with a SQL statement returns the same rows as DuckDB running that statement.

A job ``<name>_job`` in a plans module is paired with the module constant
``<NAME>_SQL``; both read the same Parquet tables. The jobs run on the odd
copy of the tables (nulls, repeated rows and keys) and on the sf0.01 tables.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import oracle
import tidecast.plans

# Jobs whose result is approximate by design: (SQL constant, relative tolerance).
APPROXIMATE = {"active_cells_approx": ("ACTIVE_CELLS_EXACT_SQL", 0.05)}


def _pairs():
    out = []
    for info in pkgutil.iter_modules(tidecast.plans.__path__):
        mod = importlib.import_module(f"tidecast.plans.{info.name}")
        for attr in sorted(vars(mod)):
            if not attr.endswith("_job"):
                continue
            params = list(inspect.signature(getattr(mod, attr)).parameters)
            if params[:2] != ["spark", "data_dir"]:
                continue
            name = attr[: -len("_job")]
            sql_name = APPROXIMATE.get(name, (f"{name.upper()}_SQL", None))[0]
            if hasattr(mod, sql_name):
                out.append(pytest.param(getattr(mod, attr), getattr(mod, sql_name), name, id=name))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,name", PAIRS)
def test_job_matches_sql(spark, job, sql, name, folder):
    directory = oracle.data_dir(folder)
    df = job(spark, directory)
    if name in APPROXIMATE:
        tol = APPROXIMATE[name][1]
        got = df.toPandas()
        want = oracle.duckdb_frame(sql, directory)
        keys = [c for c in want.columns if c != "n_cells"]
        merged = got.merge(want, on=keys, how="outer", suffixes=("_got", "_want"), indicator=True)
        assert (merged["_merge"] == "both").all()
        rel = (merged.n_cells_got - merged.n_cells_want).abs() / merged.n_cells_want.clip(lower=1)
        assert rel.max() <= tol
    else:
        oracle.assert_same(df, sql, directory)
