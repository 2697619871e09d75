"""Historical reconstruction of annual effort, donor trends and allocation over fleet groups.

All inputs here are series already reduced by Spark to one row per region
and year (or per region, group and year), so every table is bounded by the
number of regions times the ~180 years from 1841, and windows partitioned by
region hold at most one region's years. The only large input is the
observed regional aggregate used for allocation; it is never shuffled on the
region key alone: the per-region totals it is joined to are broadcast after
a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.columns import WAR_YEARS
from tidecast.operators.masks import broadcast_if_bounded

# The three war-year policies and the names used in the sensitivity report:
# "exclude" fits without war years (no_war), "include" keeps them (war), and
# "partially-exclude" drops them only for series reaching back to 1918 (partial_war).
POLICY_NAMES = {"exclude": "no_war", "partially-exclude": "partial_war", "include": "war"}

# Earliest training year up to which observed war-year catch replaces the trend under "re-add".
READD_CUTOFF = {"exclude": 1939, "partially-exclude": 1914}

# Basis size of the trend per LME where it differs from the default of 6.
LME_BASIS_SIZE = {
    5: 5, 13: 5, 19: 5, 42: 5, 54: 5, 56: 5, 57: 5, 61: 5,
    8: 4, 29: 4, 31: 4, 66: 4,
    40: 3,
}

# A per-region series has at most one row per year from 1841 on, so tables of
# regions x years stay far below this bound even for thousands of regions.
SERIES_BROADCAST_ROWS = 2_000_000

# A catch trend has no baseline if its reference years lie below this share of its largest earlier value.
LEAST_BASELINE = 0.01


def reconstruct(
    effort_series: DataFrame,
    catch_series: DataFrame,
    drivers: DataFrame,
    peaks: DataFrame,
    training: DataFrame,
    fits: DataFrame,
    war_decision: str = "no-add",
    reference: tuple[int, int] = (1945, 1955),
    fill_gaps: bool = True,
    floor: bool = True,
    start_year: int = 1841,
    fit_from: int = 1861,
    cut_year: int = 1950,
    key: str = "region_key",
) -> DataFrame:
    """The reconstructed annual series of every (policy, region) from ``start_year``.

    ``effort_series`` (key, Year, NomActive) and ``catch_series`` (key, Year,
    catch_tot) are the observed totals; ``drivers`` (key, driver), ``peaks``
    (key, peak_year, n_after), ``training`` (policy, key, Year, value) and
    ``fits`` (policy, key, Year, pred, status) come from the earlier steps.

    Catch driver: before ``cut_year`` effort is ``Eref + Eref * (pred - Pref) / Pref``
    (floored at 0), where ``Pref`` is the mean trend over ``reference`` (or
    the trend at ``cut_year``) and ``Eref`` the mean observed effort over
    ``reference`` (or at ``cut_year``); from ``cut_year`` the observation.
    Effort driver: the observation, else the trend, up to the peak (with
    ``fill_gaps`` off only before ``cut_year``). Years before ``fit_from``
    copy the ``fit_from`` value. ``in_fit`` tells whether the year's driver
    value was used by the fit.
    """
    lo, hi = reference
    last_effort = effort_series.groupBy(key).agg(F.max("Year").alias("last_year"))
    first_fit = training.groupBy("policy", key).agg(F.min("Year").alias("first_year"))
    regions = (
        drivers.select(key, "driver")
        .join(peaks.select(key, "peak_year", "n_after"), key)
        .join(last_effort, key, "left")
        .join(fits.select("policy", key, "status").distinct(), key)
        .join(first_fit, ["policy", key], "left")
    )
    years = F.explode(F.sequence(F.lit(start_year), F.greatest(F.col("last_year"), F.col("peak_year"),
                                                                 F.lit(cut_year - 1)))).alias("Year")
    grid = regions.select("*", years)
    used = training.select("policy", key, "Year", F.lit(True).alias("in_fit"))
    rows = (
        grid.join(effort_series.select(key, "Year", F.col("NomActive").alias("observed")), [key, "Year"], "left")
        .join(catch_series.select(key, "Year", "catch_tot"), [key, "Year"], "left")
        .join(fits.select("policy", key, "Year", "pred"), ["policy", key, "Year"], "left")
        .join(used, ["policy", key, "Year"], "left")
        .withColumn("in_fit", F.coalesce("in_fit", F.lit(False)))
    )
    is_war = F.col("Year").isin(*WAR_YEARS)
    readd = F.lit(False)
    if war_decision == "re-add":
        for policy, cutoff in READD_CUTOFF.items():
            readd = readd | ((F.col("policy") == policy) & (F.col("first_year") <= cutoff))
    trend = F.when(is_war & readd & F.col("catch_tot").isNotNull(), F.col("catch_tot")).otherwise(F.col("pred"))
    w = Window.partitionBy("policy", key)
    in_ref = F.col("Year").between(lo, hi)
    pref = F.coalesce(F.avg(F.when(in_ref, F.col("pred"))).over(w),
                      F.max(F.when(F.col("Year") == cut_year, F.col("pred"))).over(w))
    # History scaled to a baseline of practically nothing would be noise without bound.
    pref = F.when(pref >= LEAST_BASELINE * F.max(F.when(F.col("Year") < cut_year, F.col("pred"))).over(w), pref)
    eref = F.coalesce(F.avg(F.when(in_ref, F.col("observed"))).over(w),
                      F.max(F.when(F.col("Year") == cut_year, F.col("observed"))).over(w))
    rows = rows.withColumn("trend", trend).withColumn("Pref", pref).withColumn("Eref", eref)
    scaled = F.col("Eref") + F.col("Eref") * F.try_divide(F.col("trend") - F.col("Pref"), F.col("Pref"))
    if floor:
        # A missing history stays null; only negative effort is raised to 0.
        scaled = F.when(scaled < 0, F.lit(0.0)).otherwise(scaled)
    before = F.col("Year") < cut_year
    fill_window = F.col("Year") <= F.col("peak_year")
    if not fill_gaps:
        fill_window = fill_window & before
    catch_driven = F.col("driver") == "catch"
    value = (
        F.when(catch_driven & before, scaled)
        .when(catch_driven, F.col("observed"))
        .when(fill_window, F.coalesce(F.col("observed"), F.col("pred")))
        .otherwise(F.col("observed"))
    )
    method = (
        F.when(catch_driven & before, F.lit("catch trend"))
        .when(F.col("observed").isNotNull(), F.lit("observed"))
        .when(~catch_driven & fill_window & F.col("pred").isNotNull(), F.lit("effort trend"))
        .otherwise(F.lit("missing"))
    )
    rows = rows.withColumn("NomActive", value).withColumn("method", method)
    at_start = F.max(F.when(F.col("Year") == fit_from, F.col("NomActive"))).over(w)
    early = F.col("Year") < fit_from
    rows = rows.withColumn("NomActive", F.when(early, at_start).otherwise(F.col("NomActive"))).withColumn(
        "method", F.when(early, F.lit("copied")).otherwise(F.col("method"))
    )
    no_baseline = catch_driven & (F.col("Pref").isNull() | (F.col("Pref") == 0) | F.col("Eref").isNull())
    status = F.when((F.col("status") == "ok") & no_baseline, F.lit("no baseline")).otherwise(F.col("status"))
    return rows.select(
        "policy", key, "driver", "Year", "NomActive", "observed", "catch_tot", "pred", "in_fit", "method",
        "peak_year", "Pref", "Eref", status.alias("status"),
    )


def basis_sizes(regions: DataFrame, key: str = "region_key", lme: str = "LME",
                sizes: dict[int, int] = LME_BASIS_SIZE) -> DataFrame:
    """Basis size per region from its LME number (regions of LME 0 keep the default)."""
    entries = F.create_map(*[x for n, k in sizes.items() for x in (F.lit(n), F.lit(k))])
    return regions.select(key, F.element_at(entries, F.col(lme)).alias("k")).where(F.col("k").isNotNull())


def borrow_trend(series: DataFrame, pairs: DataFrame, reference: tuple[int, int] = (1945, 1955),
                 cut_year: int = 1950, key: str = "region_key") -> DataFrame:
    """Give each target the early shape of its donor's reconstructed effort.

    ``pairs`` holds (target, donor). Before ``cut_year`` the target becomes
    ``Tref + Tref * (donor - Dref) / Dref`` (no floor), with ``Tref`` and
    ``Dref`` the mean reconstructed effort of target and donor over
    ``reference``. The new values become the target's trend, its early catch
    is dropped and no year counts as fitted. Returns the targets' rows.
    """
    lo, hi = reference
    refs = series.where(F.col("Year").between(lo, hi)).groupBy("policy", key).agg(
        F.avg("NomActive").alias("ref")
    )
    target_pairs = pairs.select(F.col("target").alias(key), "donor")
    target = series.join(broadcast_if_bounded(target_pairs, SERIES_BROADCAST_ROWS), key)
    donor = series.select("policy", F.col(key).alias("donor"), "Year", F.col("NomActive").alias("donor_value"))
    joined = (
        target.join(donor, ["policy", "donor", "Year"], "left")
        .join(refs.select("policy", F.col(key).alias("donor"), F.col("ref").alias("Dref")), ["policy", "donor"], "left")
        .join(refs.withColumnRenamed("ref", "Tref"), ["policy", key], "left")
    )
    before = F.col("Year") < cut_year
    borrowed = F.col("Tref") + F.col("Tref") * F.try_divide(F.col("donor_value") - F.col("Dref"), F.col("Dref"))
    return joined.select(
        "policy", key, "donor", "driver", "Year",
        F.when(before, borrowed).otherwise(F.col("NomActive")).alias("NomActive"),
        "observed",
        F.when(before, F.lit(None).cast("double")).otherwise(F.col("catch_tot")).alias("catch_tot"),
        F.when(before, borrowed).alias("pred"),
        F.lit(False).alias("in_fit"),
        F.when(before, F.lit("donor trend")).otherwise(F.col("method")).alias("method"),
        "peak_year", "Tref", "Dref", "status",
    )


def with_borrowed(series: DataFrame, borrowed: DataFrame, key: str = "region_key") -> DataFrame:
    """The full series with the targets' rows replaced by their borrowed rows, in the columns both have."""
    targets = borrowed.select("policy", key).distinct()
    kept = series.join(targets, ["policy", key], "left_anti")
    shared = [c for c in series.columns if c in borrowed.columns]
    return kept.select(*shared).unionByName(borrowed.select(*shared))


def with_allocation_window(df: DataFrame, windows: DataFrame | None, key: str) -> DataFrame:
    """``df`` with the region's window columns ``_first``, ``_last``, ``_cut`` (null where the
    region keeps the defaults). ``windows`` holds (key, first, last, cut), one row per region."""
    if windows is None:
        return df.select("*", *[F.lit(None).cast("int").alias(c) for c in ("_first", "_last", "_cut")])
    w = windows.select(key, *[F.col(c).cast("int").alias(f"_{c}") for c in ("first", "last", "cut")])
    return df.join(broadcast_if_bounded(w, SERIES_BROADCAST_ROWS), key, "left")


def allocation_shares(observed: DataFrame, groups: Sequence[str], first: int = 1950, last: int = 1960,
                      key: str = "region_key", measure: str = "NomActive",
                      windows: DataFrame | None = None) -> DataFrame:
    """Each group's share of its region's effort over the reference years, a share of means.

    ``observed`` holds one row per (group, Year) or several to be summed.
    The mean is taken over the years the group has rows, so a group seen in
    one year counts as if it fished every year. Shares of a region sum to 1;
    they are null when the region's means sum to 0. ``windows`` may give
    regions their own reference years (see :func:`with_allocation_window`).
    """
    framed = with_allocation_window(observed, windows, key)
    in_window = F.col("Year").between(F.coalesce("_first", F.lit(first)), F.coalesce("_last", F.lit(last)))
    annual = framed.where(in_window).groupBy(key, *groups, "Year").agg(
        F.coalesce(F.sum(measure), F.lit(0.0)).alias("annual")
    )
    means = annual.groupBy(key, *groups).agg(F.avg("annual").alias("mean_effort"))
    totals = means.groupBy(key).agg(F.sum("mean_effort").alias("_region_total"))
    return means.join(totals, key).select(
        key, *groups, "mean_effort",
        F.when(F.col("_region_total") != 0, F.col("mean_effort") / F.col("_region_total")).alias("share"),
    )


def allocate(series: DataFrame, shares: DataFrame, groups: Sequence[str], cut_year: int = 1950,
             key: str = "region_key", windows: DataFrame | None = None, keep_unshared: bool = False) -> DataFrame:
    """Split each region's reconstructed totals before ``cut_year`` (or the region's own
    ``cut`` in ``windows``) over its groups by share.

    ``series`` holds (key, Year, NomActive) for one policy. The per-region
    yearly totals are bounded by regions x years; passed as a stored table,
    Spark sees their size and broadcasts them, so that the shares, which grow
    with the number of fleet groups, are not shuffled. A region
    with no shares (no groups in its reference years) gets no rows, or with
    ``keep_unshared`` one row per year with null groups and null effort.
    """
    framed = with_allocation_window(series, windows, key)
    totals = framed.where(F.col("Year") < F.coalesce("_cut", F.lit(cut_year))).select(
        key, "Year", F.col("NomActive").alias("_total")
    )
    joined = shares.join(totals, key)
    allocated = joined.select(key, *groups, "Year", (F.col("_total") * F.col("share")).alias("NomActive"))
    if not keep_unshared:
        return allocated
    shared = shares.select(key).distinct()
    unshared = totals.join(shared, key, "left_anti").select(
        key, *[F.lit(None).alias(g) for g in groups], "Year", F.lit(None).cast("double").alias("NomActive")
    )
    typed = unshared.select(*[F.col(c).cast(allocated.schema[c].dataType) for c in allocated.columns])
    return allocated.unionByName(typed)
