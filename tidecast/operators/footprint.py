"""The fishing footprint: classes of effort per cell, and connected fishing grounds.

Effort is summed per cell first, which combines before the shuffle, so a few
cells with much of the effort make no large task. What follows works on at most
one row per cell of the half-degree grid and sector, whatever the size of the
input.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.columns import effort_sector_label, sum_or_zero
from tidecast.operators.masks import CELL, attach_regions

# The grouped search for grounds ships to the Python workers by value, as the trend fit does.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMNS = 720  # cells of the half-degree grid from west to east
HALF = 1e-6  # sums this close to a half count as halves


def half_even(value: Column) -> Column:
    """The nearest whole number, halves going to the even neighbour: 0.5 gives 0 and 2.5 gives 2."""
    half = F.floor(value) + F.lit(0.5)
    return F.bround(F.when(F.abs(value - half) <= HALF, half).otherwise(value))


def magnitude(whole: Column) -> Column:
    """Order of magnitude of a whole number: 0 for 1 to 9, 1 for 10 to 99; null for 0 and less."""
    digits = F.floor(F.log10(whole)).cast("int")
    # Just below a high power of ten the logarithm rounds up to it.
    return F.when(whole >= 1, digits - (whole < F.pow(F.lit(10.0), digits)).cast("int"))


def cell_effort(effort: DataFrame, cells: DataFrame, *keys: str) -> DataFrame:
    """Effort by sector, ``keys`` and grid cell; effort without a sector or outside the cells is left out."""
    labelled = effort.withColumn("Sector", effort_sector_label()).where(F.col("Sector").isNotNull())
    sums = labelled.groupBy("Sector", *keys, *CELL).agg(sum_or_zero("NomActive").alias("NomActive"))
    return attach_regions(sums, cells.select(*CELL, "Seq", "Area"), "inner")


def intensity_classes(effort: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells, their area and their effort in each order of magnitude of effort per cell, by sector and year."""
    rounded = cell_effort(effort, cells, "Year").withColumn("NomActive", half_even(F.col("NomActive")))
    return rounded.groupBy("Sector", "Year", magnitude(F.col("NomActive")).alias("magnitude")).agg(
        F.count("*").alias("n_cells"), F.sum("Area").alias("area_km2"), F.sum("NomActive").alias("NomActive"))


def core_cells(fished: DataFrame, share: float = 0.95) -> DataFrame:
    """Each sector's most heavily fished cells while they hold at most ``share`` of its effort; the first always stays."""
    positive = fished.where(F.col("NomActive") > 0)
    ranked = Window.partitionBy("Sector").orderBy(F.desc("NomActive"), "Seq")
    held = F.sum("NomActive").over(ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = positive.withColumns({
        "held": held, "place": F.row_number().over(ranked), "total": F.sum("NomActive").over(Window.partitionBy("Sector"))})
    return marked.where((F.col("held") <= share * F.col("total")) | (F.col("place") == 1)).drop("held", "place", "total")


def label_grounds(seq: np.ndarray) -> np.ndarray:
    """For each cell the smallest cell number it is linked to through neighbours at sides and corners.

    The grid wraps around at the date line. Cells take the smallest label among
    their neighbours, then the label of their label, until nothing changes.
    """
    order = np.sort(seq)
    at = np.searchsorted(order, seq)
    row, column = np.divmod(order - 1, COLUMNS)
    links = []
    for down, right in ((0, 1), (1, -1), (1, 0), (1, 1)):
        beside = 1 + (row + down) * COLUMNS + (column + right) % COLUMNS
        place = np.minimum(np.searchsorted(order, beside), len(order) - 1)
        found = order[place] == beside
        links.append(np.stack([np.flatnonzero(found), place[found]]))
    a, b = np.concatenate(links, axis=1)
    label = np.arange(len(order))
    while True:
        lower = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, lower)
        new = new[new]
        if (new == label).all():
            return order[label][at]
        label = new


def _grounds(cells: pd.DataFrame) -> pd.DataFrame:
    return cells.assign(ground=label_grounds(cells["Seq"].to_numpy()))


def fishing_grounds(effort: DataFrame, cells: DataFrame, share: float = 0.95) -> DataFrame:
    """Connected areas of each sector's most heavily fished cells, named by their smallest cell number."""
    core = core_cells(cell_effort(effort, cells), share).select("Sector", "Seq", "Area", "NomActive")
    labelled = core.groupBy("Sector").applyInPandas(_grounds, "Sector string, Seq long, Area double, NomActive double, ground long")
    return labelled.groupBy("Sector", "ground").agg(
        F.count("*").alias("n_cells"), F.sum("Area").alias("area_km2"), F.sum("NomActive").alias("NomActive"))
