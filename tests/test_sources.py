"""Readers and storage: strict CSV, landing routes, JSON arrays and atomic appends."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import tempfile
from pathlib import Path

import pytest

from kerbside import tables as T
from kerbside.sources import landing
from kerbside.sources.catalog import Warehouse
from kerbside.sources.files import read_csv, read_json_array
from kerbside.spec import TableSpec, columns

REVIEWS = T.RAW_TRUCK_REVIEWS
HEADER = "order_id,language,source,review,review_id\n"


def folder() -> Path:
    return Path(tempfile.mkdtemp(prefix="kerbside-src-"))


def test_csv_quotes_newlines_and_empties(spark):
    d = folder()
    (d / "truck_reviews.csv").write_text(
        HEADER
        + '1,en,app,"Good, fast",10\n'
        + '2,en,app,"She said ""wow""",11\n'
        + '3,en,web,"two\nlines",12\n'
        + '4,,web,"",13\n'
    )
    rows = {r["review_id"]: r for r in read_csv(spark, str(d / "truck_reviews.csv"), REVIEWS).collect()}
    assert rows[10]["review"] == "Good, fast"
    assert rows[11]["review"] == 'She said "wow"'
    assert rows[12]["review"] == "two\nlines"
    assert rows[13]["language"] is None and rows[13]["review"] is None


def test_malformed_file_fails_and_keeps_previous_table(spark, wh):
    d = folder()
    (d / "good.csv").write_text(HEADER + "1,en,app,ok,10\n")
    (d / "bad.csv").write_text(HEADER + "1,en,app,ok,10\nnot-a-number,en,app,ok,11\n")
    assert landing.load_strict(wh, str(d / "good.csv"), REVIEWS) == 1
    assert landing.load_strict(wh, str(d / "bad.csv"), REVIEWS) is None
    assert [r["review_id"] for r in wh.read("raw", "truck_reviews").collect()] == [10]


def test_landing_routes_truck_apart_from_reviews(spark, wh):
    d = folder()
    (d / "truck_reviews.csv").write_text(HEADER + "1,en,app,ok,10\n")
    truck_cols = ",".join(T.RAW_TRUCK.names)
    (d / "truck.csv").write_text(truck_cols + "\n1,2,Oslo,East,NO-03,Norway,NO,0,2020,Ford,T,1,1,2021-05-01\n")
    routes = {"truck": landing.DEFAULT_ROUTES["truck"], "truck_reviews": landing.DEFAULT_ROUTES["truck_reviews"]}
    got = {r["table_name"]: r["rows_loaded"] for r in landing.ingest_landing(wh, str(d), "b1", routes).collect()}
    assert got == {"truck": 1, "truck_reviews": 1}
    again = {r["table_name"]: r["rows_loaded"] for r in landing.ingest_landing(wh, str(d), "b1", routes).collect()}
    assert again == {"truck": 0, "truck_reviews": 0}
    assert wh.read("raw", "truck").count() == 1


def test_json_array_with_invalid_byte(spark):
    d = folder()
    recs = [{"id": 1, "name": "Tea", "nested": {"a": [1, 2]}}, {"id": 2, "name": None, "nested": None}]
    data = json.dumps(recs).encode("utf-8").replace(b"Tea", b"T\xffa")  # a byte made invalid on purpose
    with gzip.open(d / "export.json.gz", "wb") as fh:
        fh.write(data)
    spec = TableSpec("t", columns(("id", "bigint", "id"), ("name", "string", "name"), ("nested", "variant", "doc")), "t")
    rows = {r["id"]: r for r in read_json_array(spark, str(d), spec.schema).collect()}
    assert rows[1]["name"] == "T�a"
    assert rows[2]["name"] is None


def test_append_is_atomic_and_idempotent(spark, wh):
    df = spark.createDataFrame([(1, "en", "app", "ok", 10)], REVIEWS.schema)
    assert wh.append("raw", REVIEWS, df, "b1") == 1
    assert wh.append("raw", REVIEWS, df, "b1") is None
    assert wh.append("raw", REVIEWS, df, "b2") == 1
    assert wh.read("raw", "truck_reviews").count() == 2


def test_tags_outside_allowed_values_are_rejected(spark, wh):
    from kerbside.spec import TagError

    bad = T.STG_MENU.with_tags(data_domain="Marketing")
    with pytest.raises(TagError):
        wh.write("staging", bad, spark.createDataFrame([], T.STG_MENU.schema))
    assert not wh.exists("staging", "stg_menu")


def test_only_new_and_sound_files_load(spark, wh):
    d = folder()
    routes = {n: landing.DEFAULT_ROUTES[n] for n in ("truck_reviews", "country")}
    country = ",".join(T.RAW_COUNTRY.names) + "\n1,Norway,NOK,NO,1,Oslo,700000\n"
    (d / "truck_reviews.csv").write_text(HEADER + '1,en,app,"two\nlines",10\n2,en,app,ok,11\n')
    (d / "country 1.csv").write_text(country + country.split("\n")[1] + "\n")

    def run(day):
        later = Warehouse(spark.newSession(), wh.root, prefix=wh.prefix)  # knows only what is stored
        return {r["table_name"]: r["rows_loaded"] for r in landing.load_new_files(later, str(d), dt.datetime(2023, 4, day), routes).collect()}

    assert run(1) == {"truck_reviews": 2, "country": 2}
    (d / "truck_reviews_2.csv").write_text(HEADER + "3,en,app,ok,12\nno-number,en,app,ok,13\n")
    (d / "truck_reviews_3.csv").write_text(HEADER + "4,en,app,ok,14\n")
    (d / "truck_reviews_4.csv").write_text(HEADER)
    assert run(2) == {"truck_reviews": 1, "country": 0}
    (d / "truck_reviews_2.csv").write_text(HEADER + "3,en,app,ok,12\n")
    assert run(3) == {"truck_reviews": 1, "country": 0}
    assert run(4) == {"truck_reviews": 0, "country": 0}
    stored = wh.read("raw", "truck_reviews", with_partitions=True).collect()
    assert sorted((r["review_id"], r["_batch"].rsplit("-", 1)[0]) for r in stored) == [
        (10, "truck_reviews.csv"), (11, "truck_reviews.csv"), (12, "truck_reviews_2.csv"), (14, "truck_reviews_3.csv")
    ]
    record = wh.read("raw", "landing_files").where("file_name LIKE 'truck_reviews_%'").orderBy("run_ts", "file_name").collect()
    assert [(r["file_name"], r["status"], r["rows_loaded"], r["malformed_rows"]) for r in record if "_" in r["file_name"][13:]] == [
        ("truck_reviews_2.csv", "rejected", 0, 1), ("truck_reviews_3.csv", "loaded", 1, 0),
        ("truck_reviews_4.csv", "loaded", 0, 0), ("truck_reviews_2.csv", "loaded", 1, 0),
    ]


def test_append_follows_a_whole_rewrite(spark, wh):
    rows = spark.createDataFrame([(1, "en", "app", "ok", 10)], REVIEWS.schema)
    wh.write("raw", REVIEWS, rows)
    assert wh.append("raw", REVIEWS, rows, "b2") == 1
    assert wh.append("raw", REVIEWS, rows, "b2") is None
    assert wh.read("raw", "truck_reviews").count() == 2
