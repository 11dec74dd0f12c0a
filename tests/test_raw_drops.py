"""Raw CSV drops made up for the tests: odd layouts, encodings and broken records."""

from __future__ import annotations

from pyspark.sql import functions as F

from catalogkit.plans import drops


def test_quarantine_and_schema_drift(spark, tmp_path):
    head = "laptop_ID,Company,Product,TypeName,Inches,ScreenResolution,Cpu,Ram,Memory,Gpu,OpSys,Weight,Price_euros"
    rest = ",,,,,,,,,"  # nine empty fields after Product and TypeName
    plain = (f'{head}\r\n1,A,"two\r\nlines, ""quoted""",T{rest}12.5\r\n\r\n2,A,P,T{rest}cheap\n3,A\n'.encode()
             + f"4,A,\xff,T{rest}1\n".encode("latin-1") + f"x,A,P,T{rest}1\n99999999999999999999,A,P,T{rest}\n".encode())
    moved = "Colour,Price_euros,laptop_ID\n7,1,5\n,'2',6\n8.5,,7\n".encode("latin-1")
    rows = [(1, "s1/a.csv", "UTF-8", plain), (2, "s2/b.csv", "ISO-8859-1", moved), (3, "s2/c.csv", "UTF-8", b"Colour\n"),
            (4, "s3/d.csv", "ISO-8859-1", f"{head}\n9,\xe9,P,T{rest}\n".encode("latin-1"))]
    spark.createDataFrame(rows, "drop_id long, feed_file string, encoding string, content binary").write.parquet(f"{tmp_path}/csv_drops.parquet")

    out = f"{tmp_path}/out"
    found = {(r["drop_id"], r["record_no"]): r["reason"] for r in drops.raw_drop_quarantine(spark, str(tmp_path), out).collect()}
    assert found == {(1, 2): "bad_value", (1, 3): "field_count", (1, 4): "undecodable", (1, 5): "bad_value", (1, 6): "bad_value", (2, 2): "bad_value"}
    taken = {r["laptop_ID"]: r for r in spark.read.parquet(f"{out}/raw_catalog").collect()}
    assert sorted(taken) == [1, 5, 7, 9]
    assert taken[1]["Product"] == 'two\r\nlines, "quoted"' and taken[1]["Price_euros"] == 12.5 and taken[9]["Company"] == "é"

    drift = {(r["source"], r["column_name"], r["change"]): tuple(r)[3:] for r in drops.catalog_schema_drift_report(spark, str(tmp_path)).collect()}
    assert drift["s2", "Colour", "added"] == (None, "double", 2, 0)
    assert drift["s2", "Price_euros", "retyped"] == ("double", "string", 1, 1)
    assert drift["s2", "laptop_ID", "missing"] == ("bigint", None, 1, 0)
    assert drift["s1", "laptop_ID", "retyped"] == ("bigint", "string", 1, 2)
    assert drift["s2", "Company", "missing"] == ("string", None, 2, 0)
    assert not [k for k in drift if k[0] == "s3"]


def test_types_are_found_over_all_files(spark, tmp_path):
    files = [
        "n,mixed,day,yes,text,gone,N\n1,1,2026-02-28,true,a,,1\n-2,,2026-03-01,FALSE,b,,2\nbroken\n",
        "mixed,n,day,yes\n1.5,3,,True\n2,99,2024-02-29,\n",
        "day,text,only header\n2026-02-30,\"x, \"\"y\"\"\n\",\n",
        "n,never filled\n",
    ]
    rows = [(i, f"s/{i}.csv", "UTF-8", f.encode()) for i, f in enumerate(files)]
    spark.createDataFrame(rows, "drop_id long, feed_file string, encoding string, content binary").write.parquet(f"{tmp_path}/csv_drops.parquet")
    out = f"{tmp_path}/out"
    found = {r.column_name: (r.inferred_type, r.drops, r.filled) for r in drops.csv_load_inferred(spark, str(tmp_path), out).collect()}
    assert found == {
        "n": ("bigint", 3, 4), "N": ("bigint", 1, 2), "mixed": ("double", 2, 3),
        # 30 February is no day, so one file makes the column text for all of them.
        "day": ("string", 3, 4), "yes": ("boolean", 2, 3), "text": ("string", 2, 3), "gone": ("string", 1, 0),
        "only header": ("string", 1, 0), "never filled": ("string", 1, 0)}
    table = spark.read.parquet(out)
    assert table.count() == 5 and dict(table.dtypes)["mixed"] == "double" and dict(table.dtypes)["yes"] == "boolean"
    filled = table.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in table.columns]).first()
    assert sorted(filled) == sorted(n for _, _, n in found.values())
