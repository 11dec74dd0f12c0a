"""Hand-worked cases for the text parsers and the outlier rule."""

from __future__ import annotations

import pytest

from catalogkit.functions import parsing
from catalogkit.plans import feed

# A made-up five-row catalog, each value chosen to exercise one rule.
CATALOG = [
    (101, "Dell", "Alpha 13", "Ultrabook", 13.3, "IPS Panel 1920x1080", "Intel Core i5 8250U 1.6GHz", "8GB",
     "256GB SSD", "Intel UHD 620", "Linux", "1.2kg", 900.0),
    (102, "Dell", "Alpha 15", "Gaming", 15.6, "4K / Touchscreen 3840x2160", "Intel Core i7 7700HQ 2.8GHz",
     "16GB", "512GB SSD", "Nvidia GTX 1060", "Windows", "2.65kg", 2000.0),
    (103, "HP", "Beta", "Notebook", 15.6, "1366x768", "AMD A9-Series 9420 3GHz", "4GB", "500GB HDD",
     "AMD Radeon R5", "No OS", "2kg", 400.0),
    (104, "HP", "Beta", "Notebook", 15.6, None, None, None, "1TB HDD", None, "Windows", None, 900.0),
    (105, "Dell", "Alpha 17", "Gaming", 17.3, "1366x768 ", "Intel 2.5 GHz", "32GB", "1TB SSD",
     "Nvidia GTX 1060", "Windows", "4.4kg", 2000.0),
]
COLUMNS = ["laptop_ID", "Company", "Product", "TypeName", "Inches", "ScreenResolution", "Cpu", "Ram",
           "Memory", "Gpu", "OpSys", "Weight", "Price_euros"]


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame(CATALOG, COLUMNS)


def test_round_half_up(spark):
    row = spark.createDataFrame([(2.675,), (1.005,), (2.0,)], ["x"]).select(
        parsing.round_half_up("x").alias("r")).collect()
    assert [r.r for r in row] == [2.68, 1.01, 2.0]


# CPU texts with their brand, model and speed, worked out by hand.
CPU_PARTS = [
    ("Arcon Nova i5 8250U 1.6GHz", "Arcon", "Nova i5 8250U", "1.6GHz"),
    ("Arcon Nova 2 GHz", "Arcon", "Nova", "2 GHz"),
    ("Arcon Nova 2.ghz turbo 3.10  gHz", "Arcon", "Nova turbo", "2.ghz"),
    ("Arcon  Nova-7", "Arcon", "Nova-7", ""),
    ("A-1 x1.5GHz", "A", "x1.5GHz", "1.5GHz"),
    ("Arcon", "Arcon", "Arcon", ""),
    ("Arcon 3GHz", "Arcon", "3GHz", "3GHz"),
    ("Arcon Nova .5GHz", "Arcon", "Nova .5GHz", "5GHz"),
    ("", "", "", ""),
    (None, None, None, None),
]


def test_cpu_parts(spark):
    texts = spark.createDataFrame([(t,) for t, *_ in CPU_PARTS], "cpu string")
    found = texts.select("cpu", parsing.cpu_brand("cpu"), parsing.cpu_model("cpu"), parsing.cpu_speed("cpu")).collect()
    assert [tuple(r) for r in found] == CPU_PARTS


def test_cpu_texts_without_a_speed_are_reported(spark, tmp_path):
    texts = [t for t, *_ in CPU_PARTS]
    rows = spark.createDataFrame([(t, "8GB", "2kg", "1x1", "G") for t in texts], "Cpu string, Ram string, Weight string, ScreenResolution string, Gpu string")
    rows.write.parquet(f"{tmp_path}/laptop_feed.parquet")
    cpu = feed.parse_failure_report(spark, str(tmp_path)).where("field = 'Cpu'").first()
    assert (cpu.total_rows, cpu.null_rows, cpu.unparseable_rows) == (10, 1, sum(speed == "" for *_, speed in CPU_PARTS))
