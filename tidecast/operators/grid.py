"""Regular half-degree grids and polygon rasterization as DataFrame jobs.

Cell centres lie on the lattice Lon = -179.75 + 0.5 i, Lat = -89.75 + 0.5 j
(i in 0..719, j in 0..359), and ``Seq = 1 + 720 j + i``.

Rasterizing uses a scanline fill written with array functions and
``explode``: rings become edges, each edge is exploded into the grid rows
whose centre latitude it crosses (half-open in y), the crossings of a feature
on a row are sorted and paired, and each pair is exploded into the cell
centres between them. The even-odd rule over all rings of a feature handles
holes and multi-part features. No Python runs per row, and the work is spread
over features, edges and rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators.masks import broadcast_if_bounded, unique_cells

RES = 0.5
LON0 = -179.75
LAT0 = -89.75
NX = 720
NY = 360


def lattice_lon(i) -> F.Column:
    return F.lit(LON0) + F.lit(RES) * i


def lattice_lat(j) -> F.Column:
    return F.lit(LAT0) + F.lit(RES) * j


def lattice_seq(i, j) -> F.Column:
    return (F.lit(1) + F.lit(NX) * j + i).cast("long")


def grid_from_extent(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """The full regular grid over the extent of a cell table, with ``present`` flags.

    The extent is four numbers; the grid is generated with ``spark.range`` over
    one index, split into columns and rows arithmetically, so no cross join is
    needed.
    """
    ext = cells.agg(F.min("Lon"), F.max("Lon"), F.min("Lat"), F.max("Lat")).first()
    if ext[0] is None:
        return cells.sparkSession.createDataFrame([], "Seq bigint, Lon double, Lat double, present boolean")
    i0 = round((ext[0] - LON0) / RES)
    i1 = round((ext[1] - LON0) / RES)
    j0 = round((ext[2] - LAT0) / RES)
    j1 = round((ext[3] - LAT0) / RES)
    nx = i1 - i0 + 1
    ids = spark.range(nx * (j1 - j0 + 1))
    i = F.lit(i0) + F.col("id") % nx
    j = F.lit(j0) + F.floor(F.col("id") / nx)
    lattice = ids.select(lattice_seq(i, j).alias("Seq"), lattice_lon(i).alias("Lon"), lattice_lat(j).alias("Lat"))
    have = unique_cells(cells).select("Lon", "Lat", F.lit(True).alias("present"))
    return lattice.join(broadcast_if_bounded(have), ["Lon", "Lat"], "left").select(
        "Seq", "Lon", "Lat", F.coalesce("present", F.lit(False)).alias("present")
    )


def split_cells(cells: DataFrame, size: float, factor: int = 2) -> DataFrame:
    """Split each cell of ``size`` degrees into ``factor`` x ``factor`` sub-cells that carry its values."""
    step = size / factor
    offsets = [(-size / 2 + step / 2 + step * k) for k in range(factor)]
    off = F.array(*[F.lit(o) for o in offsets])
    split = cells.withColumn("dx", F.explode(off)).withColumn("dy", F.explode(off))
    return split.withColumns({"Lon": F.col("Lon") + F.col("dx"), "Lat": F.col("Lat") + F.col("dy")}).drop("dx", "dy")


def refine_grid(cells: DataFrame, factor: int = 2) -> DataFrame:
    """Split each half-degree cell into ``factor`` x ``factor`` sub-cells with the same values; Area is shared out."""
    return split_cells(cells, RES, factor).select(
        "Seq", "Lon", "Lat", "LME", "fao_area", (F.col("Area") / (factor * factor)).alias("Area"))


def feature_edges(polygons: DataFrame) -> DataFrame:
    """One row per edge of every ring; a ring whose last point differs from its first is closed."""
    rings = polygons.select("feature_id", "layer", "region", F.explode("rings").alias("ring"))
    closed = rings.withColumn(
        "ring",
        F.when(
            (F.size("ring") > 0) & (F.element_at("ring", -1) != F.element_at("ring", 1)),
            F.concat("ring", F.array(F.element_at("ring", 1))),
        ).otherwise(F.col("ring")),
    ).where(F.size("ring") >= 2)
    edges = closed.select(
        "feature_id",
        "layer",
        "region",
        F.explode(
            F.expr("transform(sequence(0, size(ring) - 2), k -> struct(ring[k] AS a, ring[k + 1] AS b))")
        ).alias("e"),
    )
    return edges.select(
        "feature_id", "layer", "region",
        F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"),
        F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"),
    )


def feature_coverage(polygons: DataFrame, cells: DataFrame) -> DataFrame:
    """Every (feature, cell) pair where the cell centre lies inside the feature (even-odd rule).

    Output: feature_id, layer, region, Seq, Lon, Lat, for centres present in ``cells``.
    """
    edges = feature_edges(polygons).where(F.col("y1") != F.col("y2"))
    lo = F.least("y1", "y2")
    hi = F.greatest("y1", "y2")
    j_lo = F.greatest(F.floor((lo - F.lit(LAT0)) / RES), F.lit(0)).cast("int")
    j_hi = F.least(F.ceil((hi - F.lit(LAT0)) / RES), F.lit(NY - 1)).cast("int")
    rows = edges.where(j_lo <= j_hi).withColumn("j", F.explode(F.sequence(j_lo, j_hi)))
    yc = lattice_lat(F.col("j"))
    crossing = rows.where((F.col("y1") > yc) != (F.col("y2") > yc)).select(
        "feature_id", "layer", "region", "j",
        (F.col("x1") + (yc - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))).alias("x"),
    )
    per_row = crossing.groupBy("feature_id", "layer", "region", "j").agg(F.sort_array(F.collect_list("x")).alias("xs"))
    spans = per_row.select(
        "feature_id", "layer", "region", "j",
        F.explode(
            F.expr(
                "CASE WHEN size(xs) >= 2 THEN transform(sequence(0, cast(size(xs) / 2 AS INT) - 1), "
                "k -> struct(xs[2 * k] AS a, xs[2 * k + 1] AS b)) END"
            )
        ).alias("s"),
    ).where(F.col("s.a") < F.col("s.b"))
    i_lo = F.greatest(F.floor((F.col("s.a") - F.lit(LON0)) / RES), F.lit(0)).cast("int")
    i_hi = F.least(F.ceil((F.col("s.b") - F.lit(LON0)) / RES), F.lit(NX - 1)).cast("int")
    candidates = spans.where(i_lo <= i_hi).withColumn("i", F.explode(F.sequence(i_lo, i_hi)))
    xc = lattice_lon(F.col("i"))
    inside = candidates.where((xc >= F.col("s.a")) & (xc < F.col("s.b"))).select(
        "feature_id", "layer", "region",
        xc.alias("Lon"), lattice_lat(F.col("j")).alias("Lat"),
    )
    centres = broadcast_if_bounded(unique_cells(cells).select("Seq", "Lon", "Lat"))
    return inside.join(centres, ["Lon", "Lat"]).select("feature_id", "layer", "region", "Seq", "Lon", "Lat")


def rasterize_last_wins(polygons: DataFrame, cells: DataFrame) -> DataFrame:
    """Per layer, each covered cell takes the covering feature with the largest feature_id."""
    cov = feature_coverage(polygons, cells)
    best = F.max(F.struct("feature_id", "region")).alias("w")
    return cov.groupBy("layer", "Seq", "Lon", "Lat").agg(best).select(
        "layer", "Seq", "Lon", "Lat", F.col("w.feature_id").alias("feature_id"), F.col("w.region").alias("region")
    )


def rasterize_overlapping(polygons: DataFrame, cells: DataFrame) -> DataFrame:
    """Every (cell, region) where some feature of the region covers the cell; overlaps kept."""
    return feature_coverage(polygons, cells).select("Seq", "Lon", "Lat", "region").distinct()


def lost_features(polygons: DataFrame, cells: DataFrame) -> DataFrame:
    """Features that win no cell in their layer, with the number of centres they cover alone."""
    cov = feature_coverage(polygons, cells)
    alone = cov.groupBy("feature_id").agg(F.count(F.lit(1)).alias("n_alone"))
    winners = (
        cov.groupBy("layer", "Seq").agg(F.max("feature_id").alias("feature_id")).select("feature_id").distinct()
    )
    feats = polygons.select("layer", "feature_id", "region")
    return (
        feats.join(winners, "feature_id", "left_anti")
        .join(alone, "feature_id", "left")
        .select("layer", "feature_id", "region", F.coalesce("n_alone", F.lit(0)).cast("long").alias("n_alone"))
    )


def set_extent(cells: DataFrame, source: tuple[float, float, float, float],
               target: tuple[float, float, float, float]) -> DataFrame:
    """Relabel cell coordinates from the ``source`` box to the ``target`` box, each
    (xmin, xmax, ymin, ymax), without resampling: the cells keep their order and count and
    only Lon and Lat move, linearly, as when a raster's extent is reset."""
    sx0, sx1, sy0, sy1 = source
    tx0, tx1, ty0, ty1 = target
    fx, fy = (tx1 - tx0) / (sx1 - sx0), (ty1 - ty0) / (sy1 - sy0)
    return cells.withColumns({
        "Lon": F.lit(tx0) + (F.col("Lon") - F.lit(sx0)) * F.lit(fx),
        "Lat": F.lit(ty0) + (F.col("Lat") - F.lit(sy0)) * F.lit(fy),
    })
