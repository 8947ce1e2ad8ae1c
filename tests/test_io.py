"""Type profiling, typed CSV scans, folder ingest, mart refresh and exports."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from retentio.sources import csv
from retentio.sources.csv import normalise_name, read_csv
from retentio.sources.inference import apply_types, column_types
from retentio.sources.ingest import IngestError, ingest_directory
from retentio.sources.marts import MartKeyError, read_mart, refresh_mart, write_sorted_csv


def test_type_rules(spark):
    cols = {
        "flag01": ["0", "1", "1"],
        "yn": ["Y", "n", "y"],
        "whole": ["2", "3", "4"],
        "gappy": ["2", None, "3"],
        "blank_gap": ["2", " ", "3"],
        "frac": ["1.0", "2.5", "3"],
        "day": ["2018-01-02", "2018-01-03", None],
        "stamp": ["2018-01-02 10:00:00", "2018-01-02T11:30:00", "01/02/2018"],
        "words": ["SP", "RJ", "MG"],
        "order_id": ["123", "456", "789"],
        "empty": [None, "", " "],
        "n_items": ["1", "2", "3"],
        "is_heavy_bulky": ["x", "y", "z"],
    }
    names = list(cols)
    rows = list(zip(*[cols[n] for n in names]))
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    assert column_types(df) == {
        "flag01": "boolean",
        "yn": "boolean",
        "whole": "bigint",
        "gappy": "decimal(18,6)",
        "blank_gap": "decimal(18,6)",
        "frac": "decimal(18,6)",
        "day": "timestamp",
        "stamp": "timestamp",
        "words": "text",
        "order_id": "text",
        "empty": "text",
        "n_items": "decimal(18,6)",
        "is_heavy_bulky": "boolean",
    }


def test_products_raw_profile(spark, sf01):
    types = column_types(spark.read.parquet(f"{sf01}/products_raw.parquet"))
    assert types["product_id"] == "text" and types["is_heavy_bulky"] == "boolean"
    assert types["product_weight_g"] == "decimal(18,6)"


def test_normalise_name():
    assert normalise_name("ORDER-ID") == "order_id"
    assert normalise_name(" Gmv (R$) ") == "_gmv__r___"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_read_csv_quotes_and_nulls(spark, scratch):
    # Made-up rows: an unquoted empty field, a quoted empty string and doubled quotes.
    path = os.path.join(scratch, "in", "x.csv")
    _write(path, 'ID-A,Text B,Amount\n1,,2.5\n2,"",3\n3,"he said ""hi""",\n')
    got = read_csv(spark, path, spark.createDataFrame([], "a int, b string, c decimal(18,6)").schema)
    assert got.columns == ["id_a", "text_b", "amount"]
    rows = sorted(tuple(r) for r in got.collect())
    assert rows[0][1] is None and rows[1][1] == "" and rows[2][1] == 'he said "hi"' and rows[2][2] is None


def test_read_csv_fails_fast(spark, scratch):
    path = os.path.join(scratch, "bad", "x.csv")
    _write(path, "a,b\n1,x\nnot-a-number,y\n")
    with pytest.raises(Exception):
        read_csv(spark, path, spark.createDataFrame([], "a int, b string").schema).collect()


def test_ingest_directory(spark, scratch):
    src = os.path.join(scratch, "raw")
    _write(os.path.join(src, "Products_Clean.csv"), "product_id,product_weight_g,is_heavy_bulky\np1,350,t\np2,,f\n")
    _write(os.path.join(src, "notes.csv"), "x\n1\n")
    dest = os.path.join(scratch, "tables")
    first = {r["file_name"]: r for r in ingest_directory(spark, src, dest).collect()}
    assert first["products_clean.csv"]["status"] == "loaded" and first["products_clean.csv"]["rows_loaded"] == 2
    assert first["features_orders.csv"]["status"] == "missing"
    assert first["notes.csv"]["status"] == "ignored" and first["notes.csv"]["table_name"] is None
    loaded = spark.read.parquet(os.path.join(dest, "products_clean"))
    assert dict(loaded.dtypes) == {"product_id": "string", "product_weight_g": "decimal(18,6)", "is_heavy_bulky": "boolean"}
    again = {r["file_name"]: r["status"] for r in ingest_directory(spark, src, dest).collect()}
    assert again["products_clean.csv"] == "skipped"
    with pytest.raises(IngestError):
        ingest_directory(spark, os.path.join(scratch, "absent"), dest)
    with pytest.raises(IngestError):
        ingest_directory(spark, os.path.join(scratch, "tables"), dest)


def test_refresh_mart_rejects_bad_keys(spark, scratch):
    dest = os.path.join(scratch, "mart")
    assert read_mart(spark, dest) is None
    good = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert refresh_mart(good, dest, ["k"]).count() == 2
    with pytest.raises(MartKeyError):
        refresh_mart(spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int"), dest, ["k"])
    with pytest.raises(MartKeyError):
        refresh_mart(spark.createDataFrame([(None, 1)], "k string, v int"), dest, ["k"])
    assert sorted(r["k"] for r in read_mart(spark, dest).collect()) == ["a", "b"]


def test_failed_refresh_keeps_the_last_mart(spark, scratch):
    dest = os.path.join(scratch, "mart")
    for last in (1, 2, 3):
        # Each refresh may read the mart that it replaces.
        before = read_mart(spark, dest)
        new = spark.createDataFrame([(last,)], "v int")
        refresh_mart(new if before is None else new.unionByName(before), dest)
        broken = spark.range(4).select(F.when(F.col("id") < 3, 0).otherwise(F.raise_error(F.lit("broken"))).cast("int").alias("v"))
        with pytest.raises(Exception, match="broken"):
            refresh_mart(broken, dest)
        assert sorted(r["v"] for r in read_mart(spark, dest).collect()) == list(range(1, last + 1))


def test_copied_mart_reads_the_same(spark, scratch):
    dest, copy = os.path.join(scratch, "mart"), os.path.join(scratch, "copy")
    for v in (1, 2):
        refresh_mart(spark.createDataFrame([(v,)], "v int"), dest)
    shutil.copytree(dest, copy)
    # The older version looks the newest, as after a restore in another order.
    for folder, _, files in os.walk(os.path.join(copy, "a")):
        for name in files:
            os.utime(os.path.join(folder, name), (4e9, 4e9))
    assert read_mart(spark, copy).first()["v"] == 2
    refresh_mart(spark.createDataFrame([(3,)], "v int"), copy)
    assert read_mart(spark, copy).first()["v"] == 3 and read_mart(spark, dest).first()["v"] == 2


def test_sorted_csv_reads_back_in_order(spark, scratch):
    dest = os.path.join(scratch, "sorted")
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("x"), F.lit(None).cast("string").alias("s"))
    assert write_sorted_csv(df.repartition(5), dest, ["x"]) == 500
    back = []
    for name in sorted(os.listdir(dest)):
        if name.startswith("part-"):
            with open(os.path.join(dest, name), encoding="utf-8") as fh:
                lines = fh.read().splitlines()
            back += [int(line.split(",")[0]) for line in lines[1:]]
    assert back == list(range(500))


def test_line_breaks_inside_quotes(spark, scratch):
    # Made-up review rows: one message holds a CR LF inside quotes.
    path = os.path.join(scratch, "rev", "r.csv")
    _write(path, 'id,msg\n1,"first line\r\nsecond ""line"""\n2,plain\n')
    from retentio.sources.csv import spans_lines

    assert spans_lines(spark, path)
    rows = sorted(tuple(r) for r in read_csv(spark, path).collect())
    assert rows == [("1", 'first line\r\nsecond "line"'), ("2", "plain")]
    flat = os.path.join(scratch, "flat", "f.csv")
    _write(flat, 'id,msg\n1,"say ""hi"""\n2,\n')
    assert not spans_lines(spark, flat)
    assert sorted(tuple(r) for r in read_csv(spark, flat).collect()) == [("1", 'say "hi"'), ("2", None)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_files_with_line_breaks_are_read_by_several_tasks(spark, scratch, monkeypatch, end):
    # Made-up rows: messages over several lines, inch marks, doubled quotes, commas and gaps.
    texts = ['"one\r\ntwo, ""three""\n\nfour"', '5" pipe', "", '""', '"a ""b"""', '"' + "long\n" * 40 + '"', '"x\n","y\nz"']
    body = end.join(f"{i},{texts[i % 7]}" + ("" if i % 7 == 6 else ",w") for i in range(200))
    for name in "pq":
        _write(f"{scratch}/in/{name}.csv", f"id,msg,more{end}{body}{end}")
    monkeypatch.setattr(csv, "SPLIT_BYTES", 150)
    got = read_csv(spark, f"{scratch}/in")
    whole = csv.csv_reader(spark, got.schema).csv(f"{scratch}/in")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, whole.collect())) and got.count() == 400
    assert got.select(F.spark_partition_id()).distinct().count() > 20


def test_one_date_layout_per_column_without_time_zone(spark):
    rows = [("13/02/2018", "02/13/2018", "2017-10-15 00:00:00"), ("01/02/2018", "02/01/2018", "2017-10-15T00:00:00.000543")]
    df = spark.createDataFrame(rows, "day string, month string, iso string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = apply_types(df, column_types(df)).selectExpr(*[f"CAST({c} AS STRING) AS {c}" for c in df.columns]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [
        ("2018-02-13 00:00:00", "2018-02-13 00:00:00", "2017-10-15 00:00:00"),
        ("2018-02-01 00:00:00", "2018-02-01 00:00:00", "2017-10-15 00:00:00.000543"),
    ]


def test_a_damaged_target_fails_instead_of_being_replaced(spark, scratch):
    _write(f"{scratch}/in/a.csv", "x\n1\n")
    _write(f"{scratch}/out/a/part-0.parquet", "damaged on purpose for this test")
    with pytest.raises(Exception):
        ingest_directory(spark, f"{scratch}/in", f"{scratch}/out", datasets=["a.csv"])
    with open(f"{scratch}/out/a/part-0.parquet") as file:
        assert file.read().startswith("damaged")
