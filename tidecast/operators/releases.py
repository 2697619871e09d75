"""Comparing published effort releases, and spreading their history over grid cells.

A release table holds several releases, told apart by ``release``; the largest
name in binary order is the newest. Repeated rows count, as in the published
files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import nan_to_null, region_key, sum_or_zero
from tidecast.operators.masks import broadcast_if_bounded

RELEASE_KEYS = ["Year", "Sector", "fao_area", "LME", "eez_country_name", "SAUP", "Gear", "FGroup"]

# Releases are written as text with about 15 significant digits.
ROUNDING = 1e-9


def newest_releases(releases: DataFrame, count: int) -> list[str]:
    """Names of the ``count`` newest releases, newest first."""
    names = releases.select("release").distinct().orderBy(F.desc("release")).limit(count)
    return [row["release"] for row in names.collect()]


def diff_releases(releases: DataFrame, old: str, new: str, tolerance: float = ROUNDING) -> DataFrame:
    """Keys whose total effort differs between two releases, as ``added``, ``removed`` or ``revised``.

    Both releases are summed side by side in one aggregate, so null areas match
    each other and no join is needed. A total is null when all its values are
    missing; differences within ``tolerance`` of the larger total are rounding.
    """
    effort = nan_to_null("NomActive")
    is_old, is_new = F.col("release") == old, F.col("release") == new
    totals = releases.where(is_old | is_new).groupBy(*RELEASE_KEYS).agg(
        F.count_if(is_old).alias("old_rows"), F.count_if(is_new).alias("new_rows"),
        F.sum(F.when(is_old, effort)).alias("old_total"), F.sum(F.when(is_new, effort)).alias("new_total"),
    )
    o, n = F.col("old_total"), F.col("new_total")
    revised = (o.isNull() != n.isNull()) | F.coalesce(
        F.abs(n - o) > tolerance * F.greatest(F.abs(n), F.abs(o)), F.lit(False))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").when(revised, "revised")
    return totals.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *RELEASE_KEYS, "change", "old_total", "new_total")


def compare_region_totals(new: DataFrame, old: DataFrame, first: int, last: int) -> DataFrame:
    """Annual totals of two releases side by side, for every region of either and every year.

    Both inputs hold ``region_key``, ``Year`` and ``NomActive``; years without
    values stay null. The few rows per region and year are stacked and summed once.
    """
    sides = new.select("region_key", "Year", F.col("NomActive").alias("new"), F.lit(None).cast("double").alias("old"))
    sides = sides.unionByName(
        old.select("region_key", "Year", F.lit(None).cast("double").alias("new"), F.col("NomActive").alias("old")))
    sums = sides.where(F.col("Year").between(first, last)).groupBy("region_key", "Year").agg(
        F.sum("new").alias("new"), F.sum("old").alias("old"))
    by_year = sums.groupBy("region_key").agg(
        F.map_from_entries(F.collect_list(F.struct("Year", F.struct("new", "old")))).alias("totals"))
    years = by_year.select("region_key", "totals", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("Year"))
    found = F.try_element_at("totals", F.col("Year"))
    return years.select(
        "region_key", "Year", found["new"].alias("new_total"), found["old"].alias("old_total")
    ).withColumn("diff", F.col("new_total") - F.col("old_total")).withColumn(
        "rel_diff", F.try_divide("diff", "old_total"))


def family_series(effort: DataFrame, catch: DataFrame, families: Sequence[str]) -> DataFrame:
    """Yearly effort and catch of every group whose name contains a family word.

    ``effort`` holds ``FGroup``, ``Year`` and ``NomActive``; ``catch`` holds
    ``FGroup``, ``Year`` and the catch measures. A group may be in several families.
    """
    measures = {"NomActive": "effort_rows", "Reported": "catch_rows", "IUU": "catch_rows", "Discards": "catch_rows"}
    stacked = effort.select("FGroup", "Year", "NomActive", F.lit(True).alias("is_effort")).unionByName(
        catch.select("FGroup", "Year", "Reported", "IUU", "Discards", F.lit(False).alias("is_effort")),
        allowMissingColumns=True)
    sums = stacked.groupBy("FGroup", "Year").agg(
        F.count_if("is_effort").alias("effort_rows"), F.count_if(~F.col("is_effort")).alias("catch_rows"),
        *[sum_or_zero(m).alias(m) for m in measures])
    words = F.array(*[F.lit(word) for word in dict.fromkeys(families)])
    member = F.filter(words, lambda word: F.contains(F.col("FGroup"), word))
    return sums.withColumn("family", F.explode(member)).select(
        "family", "FGroup", "Year", *[F.when(F.col(rows) > 0, F.col(m)).alias(m) for m, rows in measures.items()])


def region_sector_totals(release: DataFrame, before: int) -> DataFrame:
    """Yearly effort of one release per region key and sector, for the years before ``before``."""
    return release.where(F.col("Year") < before).groupBy(region_key().alias("region_key"), "Sector", "Year").agg(
        sum_or_zero("NomActive").alias("total"))


def spread_over_cells(totals: DataFrame, weights: DataFrame) -> DataFrame:
    """Split each total over its region's cells in proportion to their weight.

    ``totals`` holds ``region_key``, ``Sector``, ``Year`` and ``total``;
    ``weights`` holds positive weights per ``region_key``, ``Sector`` and cell,
    and should be stored, since it is read twice. Totals of regions without
    cells keep one row with a null cell. Only the totals, bounded by regions
    and years, are sent to the cells.
    """
    keys = ["region_key", "Sector"]
    sums = weights.groupBy(*keys).agg(F.sum("weight").alias("region_weight"))
    rates = totals.join(sums, keys, "left")
    spread = weights.join(broadcast_if_bounded(rates.where(F.col("region_weight").isNotNull())), keys).select(
        "Sector", "region_key", "Lon", "Lat", "Year",
        (F.col("total") * (F.col("weight") / F.col("region_weight"))).alias("NomActive"))
    return spread.unionByName(rates.where(F.col("region_weight").isNull()).select(
        "Sector", "region_key", F.lit(None).cast("double").alias("Lon"), F.lit(None).cast("double").alias("Lat"), "Year",
        F.col("total").alias("NomActive")))
