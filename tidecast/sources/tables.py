"""Declared schemas of the input tables and a reader that applies them.

Every table is read with its declared schema so that a file whose writer
drifted (an extra column, a column in another order) is read by name, and so
that the column pruning and filter pushdown of the Parquet scan apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

EFFORT_MEASURES = ["NomActive", "EffActive", "NV", "P", "GT"]
CATCH_MEASURES = ["Reported", "IUU", "Discards"]

# Columns of one delivered effort CSV file, in file order.
EFFORT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("Lat", T.DoubleType()),
        T.StructField("Lon", T.DoubleType()),
        T.StructField("SAUP", T.IntegerType()),
        T.StructField("Gear", T.StringType()),
        T.StructField("FGroup", T.StringType()),
        T.StructField("Sector", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in EFFORT_MEASURES]
)

SCHEMAS: dict[str, T.StructType] = {
    "effort_cells": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("delivered", T.TimestampType()),
        ]
        + list(EFFORT_FILE_SCHEMA.fields)
    ),
    "catch_cells": T.StructType(
        [
            T.StructField("Seq", T.LongType()),
            T.StructField("Lat", T.DoubleType()),
            T.StructField("Lon", T.DoubleType()),
            T.StructField("Year", T.IntegerType()),
            T.StructField("CNumber", T.IntegerType()),
            T.StructField("FGroup", T.IntegerType()),
            T.StructField("Sector", T.IntegerType()),
        ]
        + [T.StructField(m, T.DoubleType()) for m in CATCH_MEASURES]
        + [T.StructField("source", T.StringType())]
    ),
    "climate_grid": T.StructType(
        [
            T.StructField("run", T.StringType()),
            T.StructField("variable", T.StringType()),
            T.StructField("Lon", T.DoubleType()),
            T.StructField("Lat", T.DoubleType()),
            T.StructField("time", T.DateType()),
            T.StructField("value", T.DoubleType()),
        ]
    ),
    "grid_cells": T.StructType(
        [
            T.StructField("Seq", T.LongType()),
            T.StructField("Lon", T.DoubleType()),
            T.StructField("Lat", T.DoubleType()),
            T.StructField("LME", T.IntegerType()),
            T.StructField("Area", T.DoubleType()),
            T.StructField("fao_area", T.IntegerType()),
        ]
    ),
    "eez_claims": T.StructType(
        [
            T.StructField("Lon", T.DoubleType()),
            T.StructField("Lat", T.DoubleType()),
            T.StructField("CNumber", T.IntegerType()),
            T.StructField("FAOname", T.StringType()),
            T.StructField("A_Code", T.IntegerType()),
            T.StructField("Admin_Country", T.StringType()),
            T.StructField("DISPUTED", T.BooleanType()),
            T.StructField("claim_order", T.IntegerType()),
        ]
    ),
    "region_mask": T.StructType(
        [
            T.StructField("Lon", T.DoubleType()),
            T.StructField("Lat", T.DoubleType()),
            T.StructField("region", T.StringType()),
        ]
    ),
    "zone_polygons": T.StructType(
        [
            T.StructField("feature_id", T.LongType()),
            T.StructField("layer", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("rings", T.ArrayType(T.ArrayType(POINT))),
        ]
    ),
    "countries": T.StructType(
        [
            T.StructField("Country", T.StringType()),
            T.StructField("SAUP_Country_Nbr", T.IntegerType()),
            T.StructField("ISO3", T.StringType()),
            T.StructField("Region", T.StringType()),
        ]
    ),
    "fgroup_codes": T.StructType(
        [
            T.StructField("FunctionalGrp", T.IntegerType()),
            T.StructField("Description", T.StringType()),
        ]
    ),
    "catch_controls": T.StructType(
        [
            T.StructField("Year", T.IntegerType()),
            T.StructField("Sector", T.StringType()),
        ]
        + [T.StructField(m, T.DoubleType()) for m in CATCH_MEASURES]
        + [T.StructField("V6", T.StringType())]
    ),
    "zone_features": T.StructType(
        [
            T.StructField("feature_id", T.LongType()),
            T.StructField("ID_mrgd", T.IntegerType()),
        ]
        + [T.StructField(name, T.StringType()) for name in (
            "nm_mrgd", "POL_TYPE", "SOVEREIGN1", "SOVEREIGN2", "continent", "fao_official", "Country_FAO", "figure_name")]
        + [T.StructField("rings", T.ArrayType(T.ArrayType(POINT)))]
    ),
    "area_codes": T.StructType(
        [
            T.StructField("lon", T.DoubleType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("value", T.DoubleType()),
        ]
    ),
    "mask_corrections": T.StructType(
        [
            T.StructField("Lon", T.DoubleType()),
            T.StructField("Lat", T.DoubleType()),
            T.StructField("LME", T.IntegerType()),
            T.StructField("fao_area", T.IntegerType()),
            T.StructField("issued", T.DateType()),
        ]
    ),
    "effort_release_prev": T.StructType(
        [
            T.StructField("idx", T.LongType()),
            T.StructField("Year", T.IntegerType()),
            T.StructField("LME", T.IntegerType()),
            T.StructField("FGroup", T.StringType()),
            T.StructField("Sector", T.StringType()),
            T.StructField("NomActive", T.DoubleType()),
        ]
    ),
    "effort_releases": T.StructType(
        [
            T.StructField("release", T.StringType()),
            T.StructField("Year", T.IntegerType()),
            T.StructField("Sector", T.StringType()),
            T.StructField("fao_area", T.IntegerType()),
            T.StructField("LME", T.IntegerType()),
            T.StructField("eez_country_name", T.StringType()),
            T.StructField("SAUP", T.IntegerType()),
            T.StructField("Gear", T.StringType()),
            T.StructField("FGroup", T.StringType()),
            T.StructField("NomActive", T.DoubleType()),
            T.StructField("Phase", T.StringType()),
        ]
    ),
    "fleet_series": T.StructType(
        [
            T.StructField("source", T.StringType()),
            T.StructField("Fleet", T.StringType()),
            T.StructField("Year", T.IntegerType()),
            T.StructField("effort", T.StringType()),
            T.StructField("common_fleet", T.StringType()),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
