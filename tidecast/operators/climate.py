"""Monthly ocean-climate grids: yearly cell means, regional weighted means, forcing and points.

A global quarter-degree grid over 600 months and two runs is billions of
rows, so every step keeps the month rows distributed: yearly means are one
hash aggregate per (run, variable, cell, year) with partial aggregation in
each scan task; the mask joined to them is per cell and size-checked before
it is broadcast; the spin-up years are built per cell from a map of at most
twenty control years rather than by joining year rows to year rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import climate_value, valid_climate_value
from tidecast.operators.masks import broadcast_if_bounded

CELL = ["Lon", "Lat"]
LAYER = ["run", "variable"]


def clean_months(grid: DataFrame) -> DataFrame:
    """Month rows with fill values and NaN as null and primary production in mg C/m2/day."""
    return grid.select(*LAYER, *CELL, "time", climate_value("value", "variable").alias("value"))


def annual_cell_means(grid: DataFrame) -> DataFrame:
    """Mean of the valued months per (run, variable, Lon, Lat, Year), with the month count."""
    months = clean_months(grid).withColumn("Year", F.year("time"))
    return months.groupBy(*LAYER, *CELL, "Year").agg(
        F.avg("value").alias("value"), F.count("value").alias("n_months")
    )


def zonal_means(annual: DataFrame, cells: DataFrame, region: str = "LME") -> DataFrame:
    """Latitude-weighted yearly means per region, run and variable.

    ``cells`` maps (Lon, Lat) to ``region``, one row per cell. ``mean_all``
    divides the weighted sum by the weights of every cell of the region, with
    or without a value; ``mean_valid`` by the weights of the valued cells.
    """
    w = F.cos(F.radians(F.col("Lat")))
    region_cells = cells.select(*CELL, region).withColumn("w", w)
    totals = region_cells.groupBy(region).agg(F.sum("w").alias("w_all"))
    valued = annual.where(F.col("value").isNotNull()).join(
        broadcast_if_bounded(region_cells), CELL
    )
    sums = valued.groupBy(*LAYER, region, "Year").agg(
        F.sum(F.col("value") * F.col("w")).alias("vw"), F.sum("w").alias("w_valid")
    )
    return sums.join(broadcast_if_bounded(totals), region).select(
        *LAYER, region, "Year",
        (F.col("vw") / F.col("w_all")).alias("mean_all"),
        (F.col("vw") / F.col("w_valid")).alias("mean_valid"),
    )


def spinup_forcing(annual: DataFrame, first_year: int = 1841, control_run: str = "ctrlclim",
                   control_first: int = 1961, cycle: int = 20, runs=("obsclim", "ctrlclim")) -> DataFrame:
    """Extend each run back to ``first_year`` by cycling the control run's first ``cycle`` years.

    Year y before ``control_first`` takes the control value of year
    ``control_first + (y - first_year) mod cycle`` for the same variable and
    cell (null when that year is absent); the run's own years pass unchanged.
    """
    own = annual.where(F.col("run").isin(*runs)).select(*LAYER, *CELL, "Year", "value")
    control = (
        annual.where((F.col("run") == control_run) & F.col("Year").between(control_first, control_first + cycle - 1))
        .groupBy("variable", *CELL)
        .agg(F.map_from_entries(F.collect_list(F.struct("Year", "value"))).alias("ctrl"))
    )
    layers = own.select(*LAYER, *CELL).distinct().join(control, ["variable", *CELL], "left")
    years = F.explode(F.sequence(F.lit(first_year), F.lit(control_first - 1))).alias("Year")
    back = layers.select(*LAYER, *CELL, "ctrl", years).select(
        *LAYER, *CELL, "Year",
        F.element_at(
            F.col("ctrl"), (F.lit(control_first) + F.pmod(F.col("Year") - F.lit(first_year), F.lit(cycle))).cast("int")
        ).alias("value"),
    )
    return back.unionByName(own.where(F.col("Year") >= control_first))


def layer_difference(annual: DataFrame, first: int = 1961, last: int = 2010) -> DataFrame:
    """Per (run, variable, cell): the ``first`` and ``last`` year means and their difference."""
    out = annual.groupBy(*LAYER, *CELL).agg(
        F.max(F.when(F.col("Year") == first, F.col("value"))).alias("first"),
        F.max(F.when(F.col("Year") == last, F.col("value"))).alias("last"),
    )
    return out.withColumn("diff", F.col("last") - F.col("first"))


def point_cells(points: DataFrame, size: float = 0.5) -> DataFrame:
    """Centre of the grid cell holding each point (point_id, x, y)."""
    half = size / 2
    return points.select(
        F.col("point_id").cast("string").alias("point_id"),
        (F.floor(F.col("x") / size) * size + half).alias("Lon"),
        (F.floor(F.col("y") / size) * size + half).alias("Lat"),
    )


def point_series(grid: DataFrame, points: DataFrame, max_points: int = 1_000_000) -> DataFrame:
    """Month rows of the cell holding each point, in the grid's own units; points in cells without rows give none.

    The point list is broadcast when it has at most ``max_points`` rows and
    shuffle-joined otherwise.
    """
    located = broadcast_if_bounded(point_cells(points), max_points)
    months = grid.withColumn("value", valid_climate_value("value"))
    return months.join(located, CELL).select("point_id", "run", "variable", "time", "value")
