"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The catch-all group of effort with no known zone; it is dropped before fitting.
UNKNOWN_EEZ = "Unknown_EEZ"

# Zone name the EEZ mask gives to cells outside every national zone.
HIGH_SEAS = "High Seas"

# War years left out of trend fits: 1914-1918 and 1939-1945.
WAR_YEARS = (1914, 1915, 1916, 1917, 1918, 1939, 1940, 1941, 1942, 1943, 1944, 1945)

# Model phases of the released effort series: (label, first year, last year).
PHASES = (
    ("spin-up", 1841, 1860),
    ("transition", 1861, 1960),
    ("experiment", 1961, 2010),
    ("validation", 2011, None),
)

# mol C / m2 / s to mg C / m2 / day: 12 g per mol, 86400 s per day, 1000 mg per g.
INTPP_TO_MG_PER_DAY = 12 * 86400 * 1000

# Climate grids mark land cells with this fill value; anything above it is no data.
CLIMATE_FILL_LIMIT = 1e19


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_from_path(path: str | Column) -> Column:
    """First run of digits in the base name of a file path, as INT.

    Folders may hold digits too (``.../y1957/mapped_1957_I_570.csv``), so only
    the part after the last ``/`` is searched. No digits gives null. The base
    name is cut with ``substring_index``, not a regular expression, which
    would be retried from every position of the path.
    """
    base = F.substring_index(col(path), "/", -1)
    return F.regexp_extract(base, r"(\d+)", 1).try_cast("int")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, nulls included, pass through."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def sum_or_zero(c: str | Column) -> Column:
    """Sum of the non-null, non-NaN values, 0.0 when there are none."""
    return F.coalesce(F.sum(nan_to_null(c)), F.lit(0.0))


def effort_sector_label(sector: str | Column = "Sector") -> Column:
    """Effort sectors: ``I`` is Industrial, the artisanal codes Artisanal; null stays null."""
    s = col(sector)
    return F.when(s.isNull(), F.lit(None).cast("string")).when(s == "I", "Industrial").otherwise("Artisanal")


def catch_sector_label(code: str | Column = "Sector") -> Column:
    """Catch sector codes: 2 is artisanal, any other code industrial; null stays null."""
    s = col(code)
    return F.when(s.isNull(), F.lit(None).cast("string")).when(s == 2, "artisanal").otherwise("industrial")


def fgroup_label(description: str | Column) -> Column:
    """A functional-group description with every space and comma removed."""
    return F.translate(col(description), " ,", "")


def region_key(lme: str | Column = "LME", fao_area: str | Column = "fao_area") -> Column:
    """Reconstruction region: ``LME_<n>``, or ``LME0_FAO_<area>`` for LME 0 (``NA`` if no area)."""
    lme_c, fao_c = col(lme), col(fao_area)
    return F.when(lme_c != 0, F.concat(F.lit("LME_"), lme_c.cast("string"))).otherwise(
        F.concat(F.lit("LME0_FAO_"), F.coalesce(fao_c.cast("string"), F.lit("NA")))
    )


def eez_region_key(eez: str | Column = "eez_country_name", fao_area: str | Column = "fao_area") -> Column:
    """Zone key that splits the high seas by FAO area: ``HighSea_FAO_<area>`` (``NA`` if no
    area) for the high seas, ``EEZ_<name>`` for a national zone, null when the zone is unknown."""
    eez_c, fao_c = col(eez), col(fao_area)
    return F.when(eez_c == HIGH_SEAS, F.concat(F.lit("HighSea_FAO_"), F.coalesce(fao_c.cast("string"), F.lit("NA")))).when(
        eez_c.isNotNull(), F.concat(F.lit("EEZ_"), eez_c)
    )


# Codes of the regional model-area mask and their names; 0 is sea outside every model area.
MODEL_AREA_NAMES = {
    0: "Undefine_sea",
    1: "Humboldt",
    2: "North_Sea",
    3: "Mediterranean",
    4: "Baltic_Sea",
    5: "SE_Australia",
    6: "East_Bass_Strait",
    7: "Cook_Strait",
    8: "Hawaiian_long_line",
    9: "Benguela",
    10: "EBS_Shelf",
}

# Name of a cell the model-area mask leaves without a code.
MODEL_AREA_MISSING = "Land"


def decode_code(code: str | Column, names: dict[int, str] = MODEL_AREA_NAMES,
                missing: str | None = MODEL_AREA_MISSING) -> Column:
    """Mask code to name through ``names``; a null code becomes ``missing``, an unknown code null."""
    c = col(code)
    lookup = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return F.when(c.isNull(), F.lit(missing)).otherwise(F.try_element_at(lookup, c))


def phase_label(year: str | Column = "Year", phases: Sequence[tuple] = PHASES) -> Column:
    """Model phase of a year from a list of (label, first, last) breaks."""
    y = col(year)
    expr = None
    for label, first, last in phases:
        cond = y >= first if last is None else y.between(first, last)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def release_phase(year: str | Column = "Year") -> Column:
    """Phase of the effort release: transition before 1961, experiment from then on."""
    return F.when(col(year) < 1961, "transition").when(col(year).isNotNull(), "experiment")


def parse_number_text(text: str | Column) -> Column:
    """Number stored as text: outer spaces trimmed, thousands commas removed; unreadable is null."""
    cleaned = F.regexp_replace(F.trim(col(text)), ",", "")
    decimal = cleaned.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(decimal, cleaned.try_cast("double"))


def is_war_year(year: str | Column = "Year") -> Column:
    return col(year).isin(*WAR_YEARS)


def valid_climate_value(value: str | Column = "value") -> Column:
    """Climate value in its own unit, with fill values and NaN as null."""
    v = nan_to_null(value)
    return F.when(v > CLIMATE_FILL_LIMIT, F.lit(None).cast("double")).otherwise(v)


def climate_value(value: str | Column = "value", variable: str | Column = "variable") -> Column:
    """Climate value with fill values and NaN as null, primary production in mg C/m2/day."""
    v = valid_climate_value(value)
    return F.when(col(variable) == "intpp", v * F.lit(float(INTPP_TO_MG_PER_DAY))).otherwise(v)
