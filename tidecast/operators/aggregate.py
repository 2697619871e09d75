"""Aggregations of cell-level effort and catch.

Each aggregate is one ``groupBy().agg()``: Spark sums inside each input task
first (partial aggregation), shuffles the partial sums on the group keys and
merges them, so a hot key (one country holding a tenth of the rows, a few
cells holding much of the effort) never sends its raw rows through one task.
Labels are attached after aggregation, on the reduced rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions.columns import (
    UNKNOWN_EEZ,
    catch_sector_label,
    effort_sector_label,
    fgroup_label,
    nan_to_null,
    region_key,
    sum_or_zero,
    year_from_path,
)
from tidecast.operators.masks import attach_model_regions, attach_regions, broadcast_if_bounded
from tidecast.sources.tables import CATCH_MEASURES, EFFORT_MEASURES

EFFORT_REGION_KEYS = ["Year", "eez_country_name", "fao_area", "LME", "SAUP", "Gear", "FGroup", "Sector"]
CATCH_REGION_KEYS = ["Year", "eez_country_name", "fao_area", "LME", "SAUP", "fgroup_code", "Sector"]

# Lookup tables (countries, group codes) are bounded vocabularies; a few
# thousand rows is far above any real list.
LOOKUP_BROADCAST_ROWS = 100_000


def prepare_effort(effort: DataFrame) -> DataFrame:
    """Raw effort records with ``Year`` from the file name and NaN turned into null."""
    out = effort.withColumn("Year", year_from_path("source_file"))
    for f in effort.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            out = out.withColumn(f.name, nan_to_null(f.name))
    return out


def prepare_catch(catch: DataFrame) -> DataFrame:
    """Catch records with NaN measures turned into null."""
    out = catch
    for m in CATCH_MEASURES:
        out = out.withColumn(m, nan_to_null(m))
    return out


def sum_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per distinct key tuple (nulls group together), each measure summed, 0.0 if none."""
    return df.groupBy(*keys).agg(*[sum_or_zero(m).alias(m) for m in measures])


def effort_by_region(effort: DataFrame, regions: DataFrame) -> DataFrame:
    """Effort summed by EEZ, FAO area, LME, country, gear, group, sector and year.

    ``effort`` is prepared effort (see :func:`prepare_effort`); ``regions`` the
    overlaid cell masks (see ``masks.cell_regions``).
    """
    cols = ["Year", "Lon", "Lat", "SAUP", "Gear", "FGroup", "Sector"] + EFFORT_MEASURES
    joined = attach_regions(effort.select(*cols), regions.select("Lon", "Lat", "LME", "fao_area", "eez_country_name"))
    return sum_measures(joined, EFFORT_REGION_KEYS, EFFORT_MEASURES)


def effort_by_model_region(effort: DataFrame, region_mask: DataFrame, keep_unmatched: bool = True) -> DataFrame:
    """Effort summed by overlapping model region, country, gear, group, sector and year.

    A record counts once in every region holding its cell; with
    ``keep_unmatched`` a record in no region counts once under a null region.
    """
    cols = ["Year", "Lon", "Lat", "SAUP", "Gear", "FGroup", "Sector"] + EFFORT_MEASURES
    joined = attach_model_regions(effort.select(*cols), region_mask, keep_unmatched)
    return sum_measures(joined, ["Year", "region", "SAUP", "Gear", "FGroup", "Sector"], EFFORT_MEASURES)


def collapse_sectors(rows: DataFrame, measures: Sequence[str] = ("NomActive", "NV", "P")) -> DataFrame:
    """Effort per region and fleet group in two sectors, Industrial and Artisanal; null sectors dropped.

    ``rows`` are records with their regions, or sums of them."""
    labelled = rows.where(F.col("Sector").isNotNull()).withColumn("Sector", effort_sector_label("Sector"))
    return sum_measures(labelled, EFFORT_REGION_KEYS, list(measures))


def fgroup_lookup(fgroups: DataFrame) -> DataFrame:
    """Group code to label (its description less spaces and commas), unique on the code."""
    return fgroups.groupBy("FunctionalGrp").agg(F.min(fgroup_label("Description")).alias("FGroupLabel"))


def country_lookup(countries: DataFrame) -> DataFrame:
    """Country code to name, unique on the code."""
    return countries.groupBy("SAUP_Country_Nbr").agg(F.min("Country").alias("Country"))


def label_catch(agg: DataFrame, fgroups: DataFrame, countries: DataFrame | None = None) -> DataFrame:
    """Attach country names and group labels to aggregated catch; recode the sector."""
    out = agg.join(
        broadcast_if_bounded(fgroup_lookup(fgroups), LOOKUP_BROADCAST_ROWS),
        F.col("fgroup_code") == F.col("FunctionalGrp"),
        "left",
    ).drop("FunctionalGrp").withColumnRenamed("FGroupLabel", "FGroup")
    if countries is not None:
        out = out.join(
            broadcast_if_bounded(country_lookup(countries), LOOKUP_BROADCAST_ROWS),
            F.col("SAUP") == F.col("SAUP_Country_Nbr"),
            "left",
        ).drop("SAUP_Country_Nbr")
    return out.withColumn("Sector", catch_sector_label("Sector"))


def catch_by_region(catch: DataFrame, regions: DataFrame) -> DataFrame:
    """Catch summed by year, EEZ, FAO area, LME, country code, group code and sector code."""
    facts = prepare_catch(catch).select(
        "Year", "Lon", "Lat", F.col("CNumber").alias("SAUP"), F.col("FGroup").alias("fgroup_code"),
        "Sector", *CATCH_MEASURES,
    )
    joined = attach_regions(facts, regions.select("Lon", "Lat", "LME", "fao_area", "eez_country_name"))
    return sum_measures(joined, CATCH_REGION_KEYS, CATCH_MEASURES)


def catch_by_model_region(catch: DataFrame, region_mask: DataFrame, keep_unmatched: bool = True) -> DataFrame:
    """Catch summed by overlapping model region, year, country code, group code and sector code."""
    facts = prepare_catch(catch).select(
        "Year", "Lon", "Lat", F.col("CNumber").alias("SAUP"), F.col("FGroup").alias("fgroup_code"),
        "Sector", *CATCH_MEASURES,
    )
    joined = attach_model_regions(facts, region_mask, keep_unmatched)
    return sum_measures(joined, ["Year", "region", "SAUP", "fgroup_code", "Sector"], CATCH_MEASURES)


def gridded_effort(effort: DataFrame) -> DataFrame:
    """Nominal effort per cell, year and the two collapsed sectors; null sectors dropped."""
    labelled = effort.where(F.col("Sector").isNotNull()).withColumn("Sector", effort_sector_label("Sector"))
    return sum_measures(labelled, ["Sector", "Lat", "Lon", "Year"], ["NomActive"])


def hierarchy_totals(with_regions: DataFrame, measure: str = "NomActive") -> DataFrame:
    """Totals per LME, per EEZ, per FAO area and overall, in one pass (grouping sets)."""
    keyed = with_regions.select(
        F.col("LME").cast("string").alias("lme"),
        F.col("eez_country_name").alias("eez"),
        F.col("fao_area").cast("string").alias("fao"),
        nan_to_null(measure).alias("m"),
    )
    sets = keyed.groupingSets([["lme"], ["eez"], ["fao"], []], "lme", "eez", "fao").agg(
        F.coalesce(F.sum("m"), F.lit(0.0)).alias(measure),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits: lme is the highest bit, fao the lowest; a set bit means "not grouped".
    level = (
        F.when(F.col("gid") == 3, "lme").when(F.col("gid") == 5, "eez").when(F.col("gid") == 6, "fao").otherwise("all")
    )
    value = (
        F.when(F.col("gid") == 3, F.col("lme")).when(F.col("gid") == 5, F.col("eez")).when(F.col("gid") == 6, F.col("fao"))
    )
    return sets.select(level.alias("level"), value.alias("value"), measure)


def excluded_share(with_lme: DataFrame, group_col: str = "FGroup", excluded_value: str = UNKNOWN_EEZ) -> DataFrame:
    """Effort in a dropped group, as totals and a percentage, per LME and overall."""
    nom = nan_to_null("NomActive")
    keyed = with_lme.select(
        "LME",
        F.when(F.col(group_col) == excluded_value, nom).alias("ex"),
        nom.alias("nom"),
    )
    sets = keyed.groupingSets([["LME"], []], "LME").agg(
        F.coalesce(F.sum("ex"), F.lit(0.0)).alias("excluded"),
        F.coalesce(F.sum("nom"), F.lit(0.0)).alias("total"),
        F.grouping_id().alias("gid"),
    )
    return sets.select(
        F.when(F.col("gid") == 0, "lme").otherwise("all").alias("scope"),
        F.when(F.col("gid") == 0, F.col("LME")).alias("LME"),
        "excluded",
        "total",
        F.try_divide(F.col("excluded") * 100.0, F.nullif(F.col("total"), F.lit(0.0))).alias("pct"),
    )


def effort_region_series(effort_with_cells: DataFrame) -> DataFrame:
    """Annual nominal effort per reconstruction region key.

    Drops the unknown-EEZ group (and null groups) and records in no grid cell.
    """
    kept = effort_with_cells.where(
        F.col("FGroup").isNotNull() & (F.col("FGroup") != UNKNOWN_EEZ) & F.col("LME").isNotNull()
    )
    return sum_measures(kept.withColumn("region_key", region_key()), ["region_key", "Year"], ["NomActive"])


def catch_with_total(catch: DataFrame) -> DataFrame:
    """Catch records with ``catch_tot`` = Reported + IUU (null if either is null)."""
    c = prepare_catch(catch)
    return c.withColumn("catch_tot", F.col("Reported") + F.col("IUU"))


def catch_region_series(catch_with_cells: DataFrame) -> DataFrame:
    """Annual total catch (reported plus IUU) and record count per reconstruction region key."""
    kept = catch_with_cells.where(F.col("LME").isNotNull()).withColumn("region_key", region_key())
    return kept.groupBy("region_key", "Year").agg(
        sum_or_zero("catch_tot").alias("catch_tot"),
        F.count(F.lit(1)).alias("n_rows"),
    )
