"""Reading delivered effort files: the streamed jobs before any file has arrived, and reads of named files."""

from __future__ import annotations

import itertools
import os
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import types as T

from tidecast import session
from tidecast.plans.effort import EFFORT_BY_REGION_COLUMNS
from tidecast.sources.effort_files import read_effort_files
from tidecast.sources.sinks import read_csv, read_sorted_csv, write_csv


def test_named_files_only_are_read(spark, tmp_path):
    # Delivered files made up for the test: two years, two sectors, one folder with digits of its own.
    header = "delivered,Lat,Lon,SAUP,Gear,FGroup,Sector,NomActive,EffActive,NV,P,GT\n"
    line = "2020-01-01 00:00:00,0.25,0.25,{saup},Trawl,demersal,{sector},1.0,1.0,1.0,1.0,\n"
    for folder, year, sector, saup in (("d1999", 1990, "I", 1), ("d1999", 1990, "UP", 2), ("x", 1991, "I", 3)):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / f"mapped_{year}_{sector}_{saup}.csv").write_text(header + line.format(saup=saup, sector=sector))
    rows = read_effort_files(spark, str(tmp_path), years=[1990, 1985], sectors=["I"]).collect()
    assert [(r.source_file, r.Year, r.SAUP) for r in rows] == [("d1999/mapped_1990_I_1.csv", 1990, 1)]
    assert read_effort_files(spark, str(tmp_path), years=[1991]).count() == 1
    assert read_effort_files(spark, str(tmp_path)).count() == 3


def test_quoted_empty_text_and_escaped_file_names(spark, tmp_path):
    # A delivered file made up for the test, with a space, a plus and a percent sign in its name.
    header = "delivered,Lat,Lon,SAUP,Gear,FGroup,Sector,NomActive,EffActive,NV,P,GT\n"
    (tmp_path / "mapped 1990+5%_I_1.csv").write_text(header + '2020-01-01 00:00:00,0.25,0.25,1,"",demersal,,1.0,1.0,1.0,1.0,\n')
    row = read_effort_files(spark, str(tmp_path)).first()
    assert (row.source_file, row.Year, row.Gear, row.Sector) == ("mapped 1990+5%_I_1.csv", 1990, "", None)


def test_each_file_is_parsed_as_one_stream(spark, tmp_path):
    # A delivered file made up for the test: Windows line ends, an empty line and quoted text with a line break.
    lines = ["delivered,Lat,Lon,SAUP,Gear,FGroup,Sector,NomActive,EffActive,NV,P,GT",
             '2020-01-01 00:00:00,0.25,0.25,1,"Trawl,\ndeep",demersal, I ,1.0,1.0,1.0,1.0,', "",
             "2020-01-01 00:00:00,0.25,0.25,2,Trawl,demersal,I,1.0,1.0,1.0,1.0,2.0", ""]
    (tmp_path / "mapped_1990_I_1.csv").write_bytes("\r\n".join(lines).encode())
    rows = read_effort_files(spark, str(tmp_path)).orderBy("SAUP").collect()
    assert [(r.Gear, r.Sector, r.GT) for r in rows] == [("Trawl,\ndeep", " I ", None), ("Trawl", "I", 2.0)]


def test_csv_keeps_padded_empty_and_null_text_apart(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("t", T.StringType())])
    rows = [(1, "  padded "), (2, ""), (3, None), (4, 'a "quoted", text'), (5, " ")]
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), schema).collect())) == rows


def test_a_sorted_csv_is_read_in_its_order_without_sorting_again(spark, tmp_path):
    rows = spark.range(50_000).selectExpr("cast(hash(id) as int) AS k", "cast(id as string) AS t")
    out = str(tmp_path / "a folder")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several part files in spite of few rows
    write_csv(rows.repartition(7), out, sort_by=["k"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = read_sorted_csv(spark, out, rows.schema)
    assert len(stored.inputFiles()) > 1 and all(file.endswith(".csv.gz") for file in stored.inputFiles())
    assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in stored.collect()] == [tuple(r) for r in rows.orderBy("k").collect()]


def test_a_cluster_needs_a_shared_checkpoint_folder():
    conf = SimpleNamespace(get=lambda key, default: default)
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None, getConf=lambda: conf)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(SimpleNamespace(sparkContext=context))
