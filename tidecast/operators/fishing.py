"""Effort and catch side by side: per zone and fleet, per unit of effort, and as model inputs.

Both facts are stacked and summed in one aggregate instead of being joined:
sums combine before the shuffle, and keys that only one side has need no care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import (
    UNKNOWN_EEZ, catch_sector_label, effort_sector_label, nan_to_null, sum_or_zero, year_from_path,
)
from tidecast.operators.aggregate import catch_with_total, fgroup_lookup
from tidecast.operators.climate import annual_cell_means, zonal_means
from tidecast.operators.masks import (
    attach_model_regions, attach_regions, broadcast_if_bounded, model_region_bridge, resolve_claims,
)


def zone_access(effort: DataFrame, catch: DataFrame, claims: DataFrame) -> DataFrame:
    """Yearly effort and catch in each national zone, by the holder's own fleets and by foreign ones.

    ``effort`` is prepared effort. A cell belongs to its winning claim; the high seas are left out.
    """
    zones = resolve_claims(claims).where(F.col("CNumber") != 0).select(
        "Lon", "Lat", F.col("FAOname").alias("eez_country_name"), F.col("CNumber").alias("holder"))
    facts = effort.select("Lon", "Lat", "Year", F.col("SAUP").alias("country"), F.col("NomActive").alias("effort")).unionByName(
        catch_with_total(catch).select("Lon", "Lat", "Year", F.col("CNumber").alias("country"), F.col("catch_tot").alias("catch")),
        allowMissingColumns=True)
    # Summing per country first turns the count of distinct countries into a plain count.
    zone = ["eez_country_name", "holder", "Year"]
    fleets = facts.join(broadcast_if_bounded(zones), ["Lon", "Lat"]).groupBy(*zone, "country").agg(
        F.sum("effort").alias("effort"), F.sum("catch").alias("catch"))
    own = F.col("country") == F.col("holder")
    return fleets.groupBy(*zone).agg(
        *[sum_or_zero(F.when(side, F.col(measure))).alias(f"{measure}_{name}")
          for measure in ("effort", "catch") for name, side in (("own", own), ("foreign", ~own))],
        F.count_if(~own).alias("n_foreign"))


def catch_per_effort(effort: DataFrame, catch: DataFrame, cells: DataFrame, fgroups: DataFrame) -> DataFrame:
    """Effort, catch and catch per unit of effort by year, LME, country, group and sector.

    A side without rows is null, a side whose values are all missing is 0.
    ``effort`` is prepared effort; ``cells`` holds ``Lon``, ``Lat`` and ``LME``.
    """
    labels = broadcast_if_bounded(fgroup_lookup(fgroups))
    caught = catch_with_total(catch).withColumnRenamed("FGroup", "FunctionalGrp").join(labels, "FunctionalGrp", "left").select(
        "Lon", "Lat", "Year", F.col("CNumber").alias("SAUP"), F.col("FGroupLabel").alias("FGroup"),
        catch_sector_label().alias("Sector"), "catch_tot", F.lit(False).alias("is_effort"))
    stacked = effort.select(
        "Lon", "Lat", "Year", "SAUP", "FGroup", F.lower(effort_sector_label()).alias("Sector"),
        F.col("NomActive").alias("effort"), F.lit(True).alias("is_effort")).unionByName(caught, allowMissingColumns=True)
    keys = ["Year", "LME", "SAUP", "FGroup", "Sector"]
    sums = attach_regions(stacked, cells).groupBy(*keys).agg(
        F.when(F.count_if("is_effort") > 0, sum_or_zero("effort")).alias("effort"),
        F.when(F.count_if(~F.col("is_effort")) > 0, sum_or_zero("catch_tot")).alias("catch_tot"))
    return sums.withColumn("cpue", F.when(F.col("effort") > 0, F.col("catch_tot") / F.col("effort")))


def catch_by_gear(effort: DataFrame, catch: DataFrame, cells: DataFrame, fgroups: DataFrame) -> DataFrame:
    """Catch by year, LME, group and sector, split over gears by their share of the effort on the same key.

    ``effort`` is prepared effort; ``cells`` holds ``Lon``, ``Lat`` and ``LME``.
    Catch without any effort keeps one row without a gear. Sums per gear are
    combined first, so a key gathers no more rows than there are gears.
    """
    labels = broadcast_if_bounded(fgroup_lookup(fgroups))
    caught = catch_with_total(catch).withColumnRenamed("FGroup", "FunctionalGrp").join(labels, "FunctionalGrp", "left").select(
        "Lon", "Lat", "Year", F.col("FGroupLabel").alias("FGroup"), catch_sector_label().alias("Sector"), "catch_tot",
        F.lit(1).alias("caught"))
    stacked = effort.select("Lon", "Lat", "Year", "FGroup", F.lower(effort_sector_label()).alias("Sector"), "Gear",
                            F.col("NomActive").alias("effort")).unionByName(caught, allowMissingColumns=True)
    keys = ["Year", "LME", "FGroup", "Sector"]
    by_gear = attach_regions(stacked, cells).groupBy(*keys, "Gear").agg(
        F.count("caught").alias("caught"), F.sum("catch_tot").alias("catch_tot"), F.sum("effort").alias("effort"))
    gears = F.collect_list(F.when(F.col("effort") > 0, F.struct("Gear", "effort"))).alias("gears")
    by_key = by_gear.groupBy(*keys).agg(
        F.sum("caught").alias("caught"), F.coalesce(F.sum("catch_tot"), F.lit(0.0)).alias("total"), gears).where("caught > 0")
    all_gears = F.aggregate("gears", F.lit(0.0), lambda total, gear: total + gear["effort"])
    split = by_key.select(*keys, "total", all_gears.alias("all_gears"), F.explode_outer("gears").alias("gear"))
    share = F.col("gear.effort") / F.col("all_gears")
    return split.select(*keys, F.col("gear.Gear").alias("Gear"), share.alias("share"),
                        (F.col("total") * F.coalesce(share, F.lit(1.0))).alias("catch_tot"))


def model_inputs(climate: DataFrame, effort: DataFrame, catch: DataFrame, region_mask: DataFrame,
                 first: int, last: int, run: str = "obsclim") -> DataFrame:
    """Climate, effort by sector and catch per overlapping model region, one row for every region and year.

    ``effort`` is prepared effort. Sums are 0 and climate is null where there is nothing.
    """
    bridge = model_region_bridge(region_mask)
    spine = bridge.select("region").distinct().select("region", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("Year"))
    means = zonal_means(annual_cell_means(climate.where(F.col("run") == run)), bridge, "region")
    weather = means.select("region", "Year", *[
        F.when(F.col("variable") == name, F.col("mean_valid")).alias(name) for name in ("tos", "intpp")])
    fished = effort.where(F.col("FGroup").isNotNull() & (F.col("FGroup") != UNKNOWN_EEZ)).select(
        "Lon", "Lat", "Year", *[F.when(effort_sector_label() == label, F.col("NomActive")).alias(label.lower())
                                for label in ("Industrial", "Artisanal")])
    facts = fished.unionByName(catch_with_total(catch).select("Lon", "Lat", "Year", "catch_tot"), allowMissingColumns=True)
    measures = ["industrial", "artisanal", "catch_tot"]
    placed = attach_model_regions(facts.where(F.col("Year").between(first, last)), region_mask, keep_unmatched=False)
    sums = placed.groupBy("region", "Year").agg(*[F.sum(m).alias(m) for m in measures])
    stacked = spine.unionByName(weather.where(F.col("Year").between(first, last)), allowMissingColumns=True).unionByName(
        sums, allowMissingColumns=True)
    return stacked.groupBy("region", "Year").agg(
        F.max("tos").alias("tos"), F.max("intpp").alias("intpp"), *[sum_or_zero(m).alias(m) for m in measures])


def resent_files(effort: DataFrame) -> DataFrame:
    """Effort files delivered again under another path, with the rows and effort they repeat.

    ``effort`` holds the records as delivered: null and NaN are different values. Two files are copies if their base names
    and their sets of distinct lines agree. Lines are compared by two 64-bit
    hashes, and a file's set by the count and both sums of its lines' hashes, so
    no line travels whole and no file is gathered in one place.
    """
    line = [c for c in effort.columns if c not in ("source_file", "delivered")]
    # The null flags tell apart lines whose nulls stand in different columns.
    parts = [*[F.col(c) for c in line], *[F.col(c).isNull() for c in line]]
    lines = effort.groupBy(
        "source_file", F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit("second"), *parts).alias("h2")
    ).agg(F.min("delivered").alias("delivered"), F.count("*").alias("n_rows"), sum_or_zero("NomActive").alias("NomActive"))
    files = lines.groupBy("source_file").agg(
        F.min("delivered").alias("delivered"), F.sum("n_rows").alias("n_rows"), sum_or_zero("NomActive").alias("NomActive"),
        F.struct(F.count("*"), *[F.sum(F.col(h).cast("decimal(38,0)")) for h in ("h1", "h2")]).alias("content"),
    ).withColumn("name", F.substring_index("source_file", "/", -1))
    originals = files.groupBy("name", "content").agg(
        F.min_by("source_file", F.struct("delivered", "source_file")).alias("original"), F.count("*").alias("copies"))
    return files.join(originals.where(F.col("copies") > 1), ["name", "content"]).where(
        F.col("source_file") != F.col("original")
    ).select("source_file", "original", year_from_path("source_file").alias("Year"), "delivered", "n_rows", "NomActive")


def clean_records(effort: DataFrame, cells: DataFrame) -> DataFrame:
    """Delivered lines without re-sent files, with missing sectors restored and a reason where a line is unusable.

    ``effort`` holds the records as delivered. A null sector comes from the file
    name, ``mapped_<Year>_<Sector>_<SAUP>.csv``. ``reason`` is the first that
    applies: no such cell, no effort, negative effort, unknown group.
    """
    again = broadcast_if_bounded(resent_files(effort).select("source_file"))
    named = F.regexp_extract(F.substring_index("source_file", "/", -1), r"^mapped_\d+_([^_]+)_", 1)
    lines = effort.join(again, "source_file", "left_anti").withColumns({
        "Year": year_from_path("source_file"), "Sector": F.coalesce("Sector", F.nullif(named, F.lit(""))),
        "NomActive": nan_to_null("NomActive")})
    placed = attach_regions(lines, cells.select("Lon", "Lat", F.lit(True).alias("in_grid")))
    reason = (F.when(F.col("in_grid").isNull(), "no_cell").when(F.col("NomActive").isNull(), "no_effort")
              .when(F.col("NomActive") < 0, "negative_effort").when(F.col("FGroup") == UNKNOWN_EEZ, "unknown_group"))
    return placed.select("source_file", "Year", "Lat", "Lon", "SAUP", "Gear", "FGroup", "Sector", "NomActive", reason.alias("reason"))
