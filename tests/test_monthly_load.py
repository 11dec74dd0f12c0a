"""Raw CSV files, made up for the test, loaded into a small warehouse."""

from __future__ import annotations

from datetime import datetime

from catalogkit.plans import drops
from catalogkit.sources.tables import CPU_SCHEMA, GPU_SCHEMA, LAPTOP_SCHEMA, SCREEN_SCHEMA

HEADER = "laptop_ID,Company,Product,TypeName,Inches,ScreenResolution,Cpu,Ram,Memory,Gpu,OpSys,Weight,Price_euros"


def record(key, price, ram="8GB", memory="256GB SSD"):
    return f"{key},Dell,Model {key},Notebook,15.6,IPS 1920x1080,Intel Core i5 2.5GHz,{ram},{memory},Intel HD 620,No OS,2kg,{price}\n"


def test_lists_what_a_load_inserts_and_changes(spark, tmp_path):
    def add(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    at = [datetime(2026, 7, d) for d in (1, 2)]
    files = [
        # 4 lacks its memory, and 5 is broken.
        (1, "s/a.csv", at[0], [record(1, 500), record(2, 600), record(3, 700), record(4, 800, memory=""), "5,Dell\n"]),
        # The later of two files of one name and time counts; 132 GB of RAM are implausible.
        (3, "s/b.csv", at[1], [record(3, 750)]), (2, "s/b.csv", at[1], [record(3, 740)]), (4, "s/c.csv", at[1], [record(2, 1, ram="132GB")]),
    ]
    add("csv_drops", [(n, f, "UTF-8", t, (HEADER + "\n" + "".join(rows)).encode()) for n, f, t, rows in files],
        "drop_id long, feed_file string, encoding string, received_at timestamp_ntz, content binary")
    add("maker_names", [("Dell",)], "Valid_Company string")
    add("cpu_current", [(7, "Intel", "Core i5", "2.5GHz")], CPU_SCHEMA)
    add("gpu_current", [], GPU_SCHEMA)
    add("screen_current", [], SCREEN_SCHEMA)
    add("laptop_current", [], LAPTOP_SCHEMA)
    root = f"{tmp_path}/warehouse"
    first = {r.laptop_id: r for r in drops.monthly_drop_load(spark, str(tmp_path), root).collect()}
    assert {k: (r.action, r.previous_price, r.price) for k, r in first.items()} == {
        1: ("inserted", None, 500.0), 2: ("inserted", None, 600.0), 3: ("inserted", None, 750.0)}
    assert (first[1].cpu_brand, first[1].gpu_brand, first[1].screen_size) == ("Intel", "Intel", "1920x1080")
    assert drops.monthly_drop_load(spark, str(tmp_path), root).isEmpty()

    spark.createDataFrame([(5, "s/d.csv", "UTF-8", datetime(2026, 7, 3), (HEADER + "\n" + record(1, 500) + record(2, 650)).encode())],
                          "drop_id long, feed_file string, encoding string, received_at timestamp_ntz, content binary"
                          ).write.mode("append").parquet(f"{tmp_path}/csv_drops.parquet")
    later = drops.monthly_drop_load(spark, str(tmp_path), root).collect()
    assert [(r.laptop_id, r.action, r.previous_price, r.price) for r in later] == [(2, "changed", 600.0, 650.0)]
