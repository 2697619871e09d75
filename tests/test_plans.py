"""Physical plans: masks reach the facts by broadcast, scans read only what they need,
Python runs only in the trend fit, and results do not depend on partitioning."""

from __future__ import annotations

import pytest

from tidecast.operators.trend import fit_trends
from tidecast.plans import effort as EP
from tidecast.plans import reconstruct as RC
from tidecast.plans.common import effort
from tidecast.plans.series import keyed_effort

PYTHON_NODES = ("EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_flagship_broadcasts_masks_and_runs_no_python(spark, sf001, capsys):
    plan = _plan(EP.effort_by_region_table(spark, sf001), capsys)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_effort_scan_reads_only_needed_columns(spark, sf001, capsys):
    plan = _plan(effort(spark, sf001).groupBy("Year").sum("NomActive"), capsys)
    effort_schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "source_file" in line]
    assert effort_schemas and all("delivered" not in line and "GT" not in line for line in effort_schemas)


def test_group_filter_is_pushed_into_the_scan(spark, sf001, capsys):
    plan = _plan(keyed_effort(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(FGroup), Not(EqualTo(FGroup,Unknown_EEZ))]" in plan


def test_python_runs_only_in_the_trend_fit(spark, sf001, capsys):
    series_input = _plan(RC.effort_region_years(spark, sf001, RC.GLOBAL), capsys)
    assert not any(node in series_input for node in PYTHON_NODES)
    r = RC.reconstruction(spark, sf001, with_groups=False)
    # The stored fits are read back without running Python again.
    assert not any(node in _plan(r.series, capsys) for node in PYTHON_NODES)
    no_sizes = spark.createDataFrame([], "region_key string, k int")
    fit_plan = _plan(fit_trends(r.training, r.peaks, no_sizes), capsys)
    assert "FlatMapGroupsInPandas" in fit_plan and "EvalPython" not in fit_plan


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_flagship_does_not_depend_on_partitioning(spark, sf001, partitions):
    base = EP.effort_by_region_table(spark, sf001).toPandas()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        other = EP.effort_by_region_table(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    keys = list(EP.EFFORT_BY_REGION_COLUMNS[:8])
    merged = base.merge(other, on=keys, how="outer", suffixes=("_a", "_b"), indicator=True)
    assert len(base) == len(other) and (merged._merge == "both").all()
    for m in ("NomActive", "EffActive", "NV", "P", "GT"):
        assert (abs(merged[f"{m}_a"] - merged[f"{m}_b"]) <= 1e-9 * merged[f"{m}_a"].abs().clip(lower=1)).all()
