"""CSV ingest and streaming jobs: once-only intake, quarantine, restarts."""

from __future__ import annotations

import os
import tempfile

import pytest

from catalogkit.sources import ingest
from catalogkit.streaming import feed_stream

HEADER = ("laptop_ID,Company,Product,TypeName,Inches,ScreenResolution,Cpu,Ram,Memory,Gpu,OpSys,Weight,"
          "Price_euros,feed_file,feed_line,listed_at,received_at\n")


def line(key, company, price, file, n, listed, received, type_name="Notebook"):
    return (f"{key},{company},Model {key},{type_name},15.6,1366x768,Arcon Nova i5 2GHz,8GB,256GB SSD,"
            f"Glint 1,No OS,2kg,{price},{file},{n},{listed},{received}\n")


def write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)


def test_batch_ingest_once_with_quarantine_and_latin1(spark):
    root = tempfile.mkdtemp(prefix="ingest-test-")
    landing = f"{root}/landing"
    # Made-up drops: a file taken in twice (repeated lines), a bad line, and a
    # Latin-1 shop whose maker name has an accent.
    first = HEADER + line(1, "Dell", 900, "s1/a.csv", 1, "2026-01-01T10:00:00", "2026-01-01T12:00:00")
    first += line(1, "Dell", 900, "s1/a.csv", 1, "2026-01-01T10:00:00", "2026-01-01T12:00:00")
    first += "2,Dell,X,Notebook,not-a-number,1x1,c,8GB,m,g,o,2kg,5,s1/a.csv,2,2026-01-01T10:00:00,2026-01-01T12:00:00\n"
    write(f"{landing}/w1/part-0.csv", first)
    write(f"{landing}/latin/part-0.csv",
          HEADER + line(3, "Pérez ", 500, "s2/b.csv", 1, "2026-01-02T10:00:00", "2026-01-02T11:00:00"),
          encoding="latin-1")
    stats = ingest.ingest_drops(spark, f"{landing}/*", f"{root}/raw", encodings={"/latin/": "ISO-8859-1"})
    assert stats == {"files": 2, "appended": 2, "quarantined": 1}
    raw = {r.laptop_ID: r.Company for r in ingest.read_raw(spark, f"{root}/raw").collect()}
    assert raw == {1: "Dell", 3: "Pérez "}
    bad = [r.line for r in ingest.read_quarantine(spark, f"{root}/raw").collect()]
    assert len(bad) == 1 and "not-a-number" in bad[0]
    assert ingest.ingest_drops(spark, f"{landing}/*", f"{root}/raw")["files"] == 0
    write(f"{landing}/w2/part-0.csv",
          HEADER + line(1, "Dell", 800, "s1/c.csv", 1, "2026-01-03T10:00:00", "2026-01-03T12:00:00"))
    assert ingest.ingest_drops(spark, f"{landing}/*", f"{root}/raw")["appended"] == 1


def test_killed_ingest_neither_loses_nor_repeats_lines(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="killed-test-")
    landing, raw = f"{root}/landing", f"{root}/raw"
    # Made-up drops; the first one has no readable line.
    bad = "{0},Dell,X,Notebook,not-a-number,1x1,c,8GB,m,g,o,2kg,5,s1/{0}.csv,1,2026-01-01T10:00:00,2026-01-01T12:00:00\n"
    write(f"{landing}/w1/part-0.csv", HEADER + bad.format(1))
    add_part = ingest.store.add_part
    with monkeypatch.context() as broken:
        broken.setattr(ingest.store, "add_part", lambda df, root, table, n: table == "manifest" and 1 / 0 or add_part(df, root, table, n))
        with pytest.raises(ZeroDivisionError):
            ingest.ingest_drops(spark, f"{landing}/*", raw)
    write(f"{landing}/w2/part-0.csv", HEADER + bad.format(2)
          + line(3, "Dell", 900, "s1/2.csv", 2, "2026-01-01T10:00:00", "2026-01-01T12:00:00"))
    ingest.ingest_drops(spark, f"{landing}/*", raw)
    assert sorted(r.line[0] for r in ingest.read_quarantine(spark, raw).collect()) == ["1", "2"]
    assert [r.laptop_ID for r in ingest.read_raw(spark, raw).collect()] == [3]


def test_latest_and_alert_streams_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{root}/landing"
    write(f"{landing}/w1/part-0.csv", HEADER
          + line(7, "Dell", 1000, "s1/a.csv", 1, "2026-01-01T10:00:00", "2026-01-01T12:00:00")
          + line(8, "HP", 500, "s1/a.csv", 2, "2026-01-01T10:00:00", "2026-01-01T12:00:00"))
    feed_stream.latest_stream(spark, f"{landing}/*", f"{root}/tables", f"{root}/ck_latest")
    feed_stream.price_drop_stream(spark, f"{landing}/*", f"{root}/tables", f"{root}/ck_alerts")
    # The second wave: a 20% drop for key 7, a small drop for key 8, and a
    # repeat of an old line.
    write(f"{landing}/w2/part-0.csv", HEADER
          + line(7, "Dell", 800, "s1/b.csv", 1, "2026-01-02T10:00:00", "2026-01-02T12:00:00")
          + line(8, "HP", 450, "s1/b.csv", 2, "2026-01-02T10:00:00", "2026-01-02T12:00:00")
          + line(7, "Dell", 1000, "s1/a.csv", 1, "2026-01-01T10:00:00", "2026-01-01T12:00:00"))
    feed_stream.latest_stream(spark, f"{landing}/*", f"{root}/tables", f"{root}/ck_latest")
    feed_stream.price_drop_stream(spark, f"{landing}/*", f"{root}/tables", f"{root}/ck_alerts")
    feed_stream.price_drop_stream(spark, f"{landing}/*", f"{root}/tables", f"{root}/ck_alerts")
    latest = {r.laptop_ID: r.Price_euros for r in feed_stream.read_latest(spark, f"{root}/tables").collect()}
    assert latest == {7: 800.0, 8: 450.0}
    alerts = [(r.laptop_ID, r.previous_price, r.new_price) for r in feed_stream.read_price_alerts(spark, f"{root}/tables").collect()]
    assert alerts == [(7, 1000.0, 800.0)]


def test_hourly_listings_leave_out_late_rows(spark):
    root = tempfile.mkdtemp(prefix="hourly-test-")
    landing = f"{root}/landing"
    write(f"{landing}/w1/part-0.csv", HEADER
          + line(1, "Dell", 1, "s/a.csv", 1, "2026-01-05T10:15:00", "2026-01-05T12:00:00")
          + line(2, "Dell", 1, "s/a.csv", 2, "2026-01-05T10:45:00", "2026-01-05T12:00:00")
          + line(3, "Dell", 1, "s/a.csv", 3, "2026-01-03T10:45:00", "2026-01-05T12:00:00")
          + line(4, "Dell", 1, "s/a.csv", 4, "2026-01-05T11:05:00", "2026-01-05T12:00:00", "Gaming"))
    feed_stream.hourly_listings_stream(spark, f"{landing}/*", f"{root}/tables", f"{root}/ck")
    got = sorted((str(r.window_start), r.TypeName, r.listings)
                 for r in feed_stream.read_hourly_listings(spark, f"{root}/tables").collect())
    assert got == [("2026-01-05 10:00:00", "Notebook", 2), ("2026-01-05 11:00:00", "Gaming", 1)]
