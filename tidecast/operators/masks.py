"""Cell masks: resolving EEZ claims, overlaying masks and attaching regions to facts.

Facts (effort, catch) are large; masks are keyed by grid cell and therefore
bounded by the size of the global half-degree grid (720 x 360 = 259,200
cells). Masks are joined to facts as broadcast hash joins after their row count
has been checked against a bound; above the bound the join falls back to a
shuffle join, so an unexpectedly large mask never reaches the driver whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.columns import HIGH_SEAS

CELL = ["Lon", "Lat"]

# Cells of the global half-degree grid; a per-cell mask has at most this many rows.
GLOBAL_CELLS = 720 * 360

# Default bound for broadcasting a mask: a few times the global grid, which
# leaves room for overlapping masks while staying far below executor memory.
MASK_BROADCAST_ROWS = 4 * GLOBAL_CELLS


def broadcast_if_bounded(df: DataFrame, max_rows: int = MASK_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Above the bound the frame is returned unmarked and Spark plans a shuffle join instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def resolve_claims(claims: DataFrame) -> DataFrame:
    """One claim per cell: the exclusive EEZ mask.

    Claims with null ``DISPUTED`` are ignored. Among the rest an undisputed
    claim beats a disputed one, then the lowest ``claim_order`` (file order)
    wins. Exact repeated rows collapse into one. Output: the winner's columns.
    Runs as one hash aggregate per cell (partial aggregation before the
    shuffle), not as a sorted window.
    """
    cols = claims.columns
    winner = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct("DISPUTED", "claim_order"))
    return (
        claims.where(F.col("DISPUTED").isNotNull())
        .groupBy(*CELL)
        .agg(winner.alias("w"))
        .select(*[F.col("w")[c].alias(c) for c in cols])
    )


def unique_cells(grid: DataFrame) -> DataFrame:
    """Grid cells unique on (Lon, Lat); should a centre repeat, the lowest Seq is kept."""
    keep = F.min_by(F.struct("Seq", "LME", "fao_area", "Area"), F.col("Seq"))
    return grid.groupBy(*CELL).agg(keep.alias("g")).select(
        F.col("g.Seq").alias("Seq"), *CELL, F.col("g.LME").alias("LME"),
        F.col("g.fao_area").alias("fao_area"), F.col("g.Area").alias("Area"),
    )


def cell_regions(grid: DataFrame, claims: DataFrame) -> DataFrame:
    """Overlay of the LME, FAO and EEZ masks: one row per cell found in either.

    Columns: Seq, Lon, Lat, LME, fao_area, eez_country_name. Cells missing
    from a mask hold null for its columns. Grid rows and claim rows are
    stacked and reduced per cell in one aggregate, a single shuffle: the grid
    values come from the row with the lowest Seq, the zone from the winning
    claim (null DISPUTED ignored, undisputed first, then lowest claim_order).
    ``min_by`` skips rows whose ordering is null, so each side's pick sees
    only its own rows.
    """
    is_grid = F.col("_side") == 0
    stacked = grid.select(
        *CELL, "Seq", "LME", "fao_area", F.lit(None).cast("string").alias("FAOname"),
        F.lit(None).cast("boolean").alias("DISPUTED"), F.lit(None).cast("int").alias("claim_order"),
        F.lit(0).alias("_side"),
    ).unionByName(
        claims.select(
            *CELL, F.lit(None).cast("bigint").alias("Seq"), F.lit(None).cast("int").alias("LME"),
            F.lit(None).cast("int").alias("fao_area"), "FAOname", "DISPUTED", "claim_order", F.lit(1).alias("_side"),
        )
    )
    grid_pick = F.min_by(F.struct("Seq", "LME", "fao_area"), F.when(is_grid, F.col("Seq")))
    zone_pick = F.min_by(F.col("FAOname"), F.when(~is_grid & F.col("DISPUTED").isNotNull(), F.struct("DISPUTED", "claim_order")))
    per_cell = stacked.groupBy(*CELL).agg(grid_pick.alias("g"), zone_pick.alias("eez_country_name"))
    return per_cell.select(
        F.col("g.Seq").alias("Seq"), *CELL, F.col("g.LME").alias("LME"), F.col("g.fao_area").alias("fao_area"),
        "eez_country_name",
    )


def attach_regions(facts: DataFrame, regions: DataFrame, how: str = "left") -> DataFrame:
    """Add the region columns of each fact's cell by exact (Lon, Lat) equality.

    ``regions`` must be unique on (Lon, Lat), so rows never multiply. With the
    default left join, facts in no cell keep null regions.
    """
    return facts.join(broadcast_if_bounded(regions), CELL, how)


def model_region_bridge(region_mask: DataFrame) -> DataFrame:
    """Distinct (Lon, Lat, region) of an overlapping mask; repeated mask rows collapse."""
    return region_mask.select(*CELL, "region").distinct()


def attach_model_regions(facts: DataFrame, region_mask: DataFrame, keep_unmatched: bool = True) -> DataFrame:
    """Repeat each fact once per distinct model region holding its cell.

    With ``keep_unmatched`` a fact in no region stays once with a null region;
    otherwise it is dropped.
    """
    bridge = broadcast_if_bounded(model_region_bridge(region_mask))
    return facts.join(bridge, CELL, "left" if keep_unmatched else "inner")


def claims_per_cell(claims: DataFrame) -> DataFrame:
    """Zones claiming each cell, before resolution: distinct names and disputed claims."""
    distinct_rows = claims.distinct()
    return distinct_rows.groupBy(*CELL).agg(
        F.count_distinct("FAOname").alias("n_zones"),
        F.count_if(F.col("DISPUTED")).alias("n_disputed"),
    )


def mask_coverage(grid: DataFrame, claims: DataFrame) -> DataFrame:
    """Cells counted by which of the LME, FAO and EEZ masks cover them."""
    cells = unique_cells(grid).select(
        *CELL,
        (F.col("LME") != 0).alias("lme_flag"),
        F.col("fao_area").isNotNull().alias("fao_flag"),
        F.lit(True).alias("in_grid"),
    )
    eez = claims.groupBy(*CELL).agg(F.max(F.col("DISPUTED").isNotNull()).alias("eez_flag"))
    both = cells.join(eez, CELL, "full")
    return (
        both.select(
            F.coalesce("lme_flag", F.lit(False)).alias("has_lme"),
            F.coalesce("fao_flag", F.lit(False)).alias("has_fao"),
            F.coalesce("eez_flag", F.lit(False)).alias("has_eez"),
        )
        .groupBy("has_lme", "has_fao", "has_eez")
        .agg(F.count(F.lit(1)).alias("n_cells"))
    )


def dense_ids(df: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Number the distinct non-null names of a column densely from 1 in binary order."""
    names = df.select(name_col).distinct().where(F.col(name_col).isNotNull())
    return ordered_positions(names, name_col, id_col)


def ordered_positions(df: DataFrame, order_col, pos_col: str, partition_cols=()) -> DataFrame:
    """Number rows from 1 in ascending order of ``order_col`` (a name or a sort expression),
    separately within each group of ``partition_cols``.

    A distributed ranking: a range-partitioned sort, a row number inside each
    task, and offsets from the small table of per-task counts. No step moves
    a whole group into one task. Order values must be unique within a group.
    """
    parts = [F.col(c) for c in partition_cols]
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    sorted_df = df.repartitionByRange(*parts, order).sortWithinPartitions(*parts, order)
    with_pid = sorted_df.withColumn("_pid", F.spark_partition_id())
    local = with_pid.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *parts).orderBy(order))
    )
    sizes = with_pid.groupBy(*parts, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        *[F.col(c).alias(f"_o_{c}") for c in partition_cols],
        F.col("_pid").alias("_o_pid"),
        F.sum("_n").over(
            Window.partitionBy(*parts).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_off"),
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in partition_cols] + [F.col("_pid") == F.col("_o_pid")]
    joined = local.join(broadcast_if_bounded(offsets), cond)
    return joined.select(
        *df.columns,
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("int").alias(pos_col),
    )


def zone_country_codes(claims: DataFrame, countries: DataFrame) -> DataFrame:
    """Administering countries of the EEZ claims matched to country codes by name.

    Names match after trimming white space and lower-casing. ``matched`` tells
    whether a code was found. Should two countries share a name, the lowest
    code is taken.
    """
    names = (
        claims.select("Admin_Country").distinct()
        .where(F.col("Admin_Country").isNotNull() & (F.col("Admin_Country") != ""))
        .withColumn("name_key", _name_key("Admin_Country"))
    )
    lookup = (
        countries.select(_name_key("Country").alias("name_key"), "SAUP_Country_Nbr")
        .groupBy("name_key").agg(F.min("SAUP_Country_Nbr").alias("SAUP_Country_Nbr"))
    )
    return names.join(broadcast_if_bounded(lookup), "name_key", "left").select(
        "Admin_Country",
        "SAUP_Country_Nbr",
        F.col("SAUP_Country_Nbr").isNotNull().alias("matched"),
    )


def _name_key(c: str):
    """Names compared without case and outer white space."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


# A cell the FAO mask leaves empty although it lies in FAO area 34 (between an EEZ and an LME).
FAO34_PATCH = ((-14.75, 12.25, 34),)

# Zone ids up to this value are high-seas areas in the merged FAO and EEZ layer.
HIGH_SEAS_MAX_ID = 88


def patch_cells(mask: DataFrame, patches: DataFrame) -> DataFrame:
    """Upsert hand-made cell rows into a mask: a patch replaces the mask's rows of its cell,
    other rows stay. Patches may carry a subset of the mask's columns; the rest are null."""
    kept = mask.join(patches.select(*CELL).distinct(), CELL, "left_anti")
    return kept.unionByName(patches, allowMissingColumns=True).select(*mask.columns)


def fill_zone_names(zones: DataFrame) -> DataFrame:
    """Name the zones of the merged FAO and EEZ layer.

    Ids up to ``HIGH_SEAS_MAX_ID`` become 0; these zones are on no continent and
    all their names are ``High Seas``. Other zones are administered by their
    first sovereign. Without a figure name (joint regimes, overlapping claims)
    they take that name in ``fao_official``, ``Country_FAO`` and
    ``figure_name``; all three test the original ``figure_name``.
    """
    high_seas = F.col("ID_mrgd") <= HIGH_SEAS_MAX_ID
    sovereign = F.col("SOVEREIGN1")
    names = {name: F.when(high_seas, HIGH_SEAS).when(F.col("figure_name").isNull(), sovereign).otherwise(F.col(name))
             for name in ("fao_official", "Country_FAO", "figure_name")}
    continent = {"continent": F.when(high_seas, None).otherwise(F.col("continent"))} if "continent" in zones.columns else {}
    return zones.withColumns({
        **names, **continent, "ID_mrgd": F.when(high_seas, 0).otherwise(F.col("ID_mrgd")),
        "Admin_Country": F.when(high_seas, HIGH_SEAS).when(F.col("ID_mrgd").isNotNull(), sovereign),
    })
