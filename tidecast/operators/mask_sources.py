"""Cell masks from their raw sources: hand-made corrections, coded grids and named outlines.

Masks have one row per cell, so every table here is bounded by the grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import MODEL_AREA_NAMES, decode_code, sum_or_zero
from tidecast.operators.grid import feature_coverage, set_extent, split_cells
from tidecast.operators.masks import CELL, attach_regions, broadcast_if_bounded, fill_zone_names, unique_cells

# Codes of the model areas end far below this; larger values are the file's fill value.
LARGEST_AREA_CODE = 30


def correct_mask(grid: DataFrame, corrections: DataFrame) -> DataFrame:
    """LME and FAO area of every place before and after the corrections, one row per ``Lon`` and ``Lat``.

    The last issued value of each mask counts; a null corrects nothing. Places
    that only the corrections know are added, such as off-centre coordinates.
    """
    values = {"LME": "LME", "fao_area": "fao"}
    last = corrections.groupBy(*CELL).agg(*[
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("issued"))).alias(f"{short}_new") for name, short in values.items()])
    places = unique_cells(grid).select(*CELL, *[F.col(name).alias(f"{short}_before") for name, short in values.items()])
    return places.join(last, CELL, "full").select(
        *CELL, "LME_before", "fao_before",
        *[F.coalesce(f"{short}_new", f"{short}_before").alias(f"{short}_after") for short in values.values()])


def moved_effort(effort: DataFrame, corrected: DataFrame) -> DataFrame:
    """Yearly records and effort that change their LME or FAO area, by the areas before and after."""
    areas = ["LME_before", "fao_before", "LME_after", "fao_after"]
    moved = corrected.where(~F.col("LME_before").eqNullSafe(F.col("LME_after")) | ~F.col("fao_before").eqNullSafe(F.col("fao_after")))
    return attach_regions(effort, moved, "inner").groupBy("Year", *areas).agg(
        F.count("*").alias("n_records"), sum_or_zero("NomActive").alias("NomActive"))


def model_area_mask(codes: DataFrame) -> DataFrame:
    """Half-degree cells and their model area from a coded one-degree grid (``lon``, ``lat``, ``value``).

    The grid counts its longitudes eastwards from 180 degrees west. Each cell
    is split in four; fill values, NaN and null are land, unknown codes null.
    """
    moved = set_extent(codes.select(F.col("lon").alias("Lon"), F.col("lat").alias("Lat"), "value"), (0, 360, -90, 90), (-180, 180, -90, 90))
    code = F.when(F.col("value") <= LARGEST_AREA_CODE, F.col("value"))
    names = {float(key): name for key, name in MODEL_AREA_NAMES.items()}
    return split_cells(moved, 1.0).select(*CELL, decode_code(code, names).alias("model_area_name"))


def named_zones(features: DataFrame, cells: DataFrame) -> DataFrame:
    """The named zone of every covered cell; where outlines overlap, the last feature counts.

    ``feature_id`` and ``zone_id``, the id before high seas became one zone, tell where a row comes from.
    """
    outlines = features.select("feature_id", F.lit("zone").alias("layer"), F.lit(None).cast("string").alias("region"), "rings")
    last = feature_coverage(outlines, cells).groupBy("Seq", *CELL).agg(F.max("feature_id").alias("feature_id"))
    names = fill_zone_names(features.drop("rings").withColumn("zone_id", F.col("ID_mrgd")))
    return last.join(broadcast_if_bounded(names), "feature_id").select(
        "Seq", *CELL, "ID_mrgd", "continent", "fao_official", "Country_FAO", "figure_name", "feature_id", "zone_id")


def lost_zone_ids(features: DataFrame, mask: DataFrame) -> DataFrame:
    """Zone ids none of whose features has a cell in ``mask`` (as from :func:`named_zones`), with their raw names."""
    held = mask.select(F.col("zone_id").alias("ID_mrgd")).distinct()
    return features.select("ID_mrgd", "nm_mrgd").distinct().join(held, "ID_mrgd", "left_anti")
