"""Column expressions on small rows built by the tests, odd cases included."""

from __future__ import annotations

from tidecast.functions.columns import parse_number_text, region_key, year_from_path


def test_year_from_path_reads_only_the_base_name(spark):
    # Paths made up for the test: digits in folders, no slash, a trailing slash, no digits, null.
    rows = [
        ("root/y1957/mapped_1957_I_570.csv", 1957),
        ("mapped_2001_UP_1.csv", 2001),
        ("/data/s3/resent/mapped_1990_APW_76.csv", 1990),
        ("folder2017/", None),
        ("x/y/z_12/abc.csv", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "p string, want int")
    got = df.select(year_from_path("p").alias("got"), "want").collect()
    assert all(r.got == r.want for r in got), got


def test_region_key_splits_lme_zero_by_area(spark):
    rows = [(12, 27, "LME_12"), (0, 41, "LME0_FAO_41"), (0, None, "LME0_FAO_NA"), (12, None, "LME_12")]
    df = spark.createDataFrame(rows, "LME int, fao_area int, want string")
    got = df.select(region_key().alias("got"), "want").collect()
    assert all(r.got == r.want for r in got), got


def test_number_text_turns_unreadable_into_null(spark):
    # Number texts made up for the test, with the dirt the fleet tables carry.
    rows = [(" 1,234.5 ", 1234.5), ("NA", None), ("", None), ("n/a", None), ("12", 12.0), ("1e3", 1000.0), ("abc", None),
            ("12d", None), ("5f", None), ("Infinity", None), ("-.5", -0.5), ("7.", 7.0)]
    df = spark.createDataFrame(rows, "t string, want double")
    got = df.select(parse_number_text("t").alias("got"), "want").collect()
    assert all(r.got == r.want for r in got), got
