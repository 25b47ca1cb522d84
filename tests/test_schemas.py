"""Feed schemas against a plain reading of the same values."""

import datetime as dt
import re

import pytest

from feedgate.operators.records import csv_scan
from feedgate.operators.schemas import crawl_feed_schemas, register_schemas, table_schema
from feedgate.session import fresh_dir
from feedgate.sources.tables import Landing

FEEDS = "subjob_id long, source_folder string, source_extension string, trigger_extension string, headers string"


def fits(value, kind):
    def real(pattern, form):
        try:
            return bool(re.fullmatch(pattern, value)) and bool(dt.datetime.strptime(value, form))
        except ValueError:
            return False

    return {
        "bigint": lambda: bool(re.fullmatch("[+-]?[0-9]+", value)) and -(2**63) <= int(value) < 2**63,
        "double": lambda: bool(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value)),
        "date": lambda: real("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        "timestamp": lambda: real("[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:]{8}", "%Y-%m-%dT%H:%M:%S"),
        "string": lambda: True,
    }[kind]()


def plain_type(values):
    return next(k for k in ("bigint", "double", "date", "timestamp", "string") if all(fits(v, k) for v in values)) if values else "string"


COLUMNS = [
    ["1", "-7", "+0012", ""],
    ["1", "9223372036854775808"],
    ["1", "2.50", "-3"],
    ["1", "2.", ".5"],
    ["2024-02-29", ""],
    ["2024-02-29", "2023-02-29"],
    ["2024-01-01T23:59:59"],
    ["2024-01-01T24:00:00"],
    ["2024-01-01 10:00:00"],
    [" 1"],
    ["١"],
    ["", ""],
    ["1\n"],
]


def landing(spark, texts, headers):
    """A feed with the given files' lines, made up for the test."""
    feeds = spark.createDataFrame([(1, "f", ".csv", ".trg", headers), (2, "g", ".csv", ".trg", "x")], FEEDS)
    names = [f"f/{i}.csv" for i in range(len(texts))]
    objects = spark.createDataFrame([(n, 1, dt.datetime(2024, 1, 1)) for n in names], "object_key string, size_bytes long, last_modified timestamp")
    rows = [(n, i, line) for n, text in zip(names, texts) for i, line in enumerate(text, 1)]
    return feeds, objects, spark.createDataFrame(rows, "object_key string, line_no long, line string")


def test_one_misfit_decides(spark):
    length = max(map(len, COLUMNS))
    headers = "|".join(f"c{i}" for i in range(len(COLUMNS)))
    rows = [",".join(f'"{c[i]}"' if i < len(c) else "" for c in COLUMNS) for i in range(length)]
    text = [headers.replace("|", ","), *"\n".join(rows).split("\n"), headers.replace("|", ","), "5", "6," + "," * 30 + "surplus"]
    wrong = ["c0", "no number"]
    got = crawl_feed_schemas(*landing(spark, [text, wrong], headers)).orderBy("position").collect()
    assert [r["data_type"] for r in got] == [plain_type([v for v in c if v]) for c in COLUMNS]
    filled = [sum(map(bool, c)) + (2 if i == 0 else 0) for i, c in enumerate(COLUMNS)]
    assert [(r["filled"], r["empty"]) for r in got] == [(n, length + 2 - n) for n in filled]


def test_a_file_without_records_still_gives_columns(spark):
    got = crawl_feed_schemas(*landing(spark, [["a,b"]], "a|b")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, "a", "string", 0, 0), (1, 2, "b", "string", 0, 0)]


def test_given_tables_against_plain_types(spark, sf01):
    t = Landing.from_parquet(spark, sf01)
    names = {r["subjob_id"]: r["headers"].split("|") for r in t.feeds.collect()}
    first = {r["object_key"]: r["line"] for r in t.lines.where("line_no = 1").collect()}
    folders = {r["subjob_id"]: r["source_folder"] for r in t.feeds.collect()}
    values = {}
    for r in csv_scan(t.feeds, t.objects, t.lines).collect():
        header = first[f"{folders[r['subjob_id']]}/{r['file_name']}"].removeprefix("﻿").removesuffix("\r")
        expected = names[r["subjob_id"]]
        # No header of the tables holds a quoted comma.
        if [h.strip('"') for h in header.split(",")] == expected and r["fields"] != expected:
            for i, _ in enumerate(expected):
                values.setdefault((r["subjob_id"], i + 1), []).append(r["fields"][i] if i < len(r["fields"]) else "")
    got = {(r["subjob_id"], r["position"]): (r["data_type"], r["filled"], r["empty"]) for r in crawl_feed_schemas(t.feeds, t.objects, t.lines).collect()}
    for key, column in values.items():
        full = [v for v in column if v]
        assert got[key] == (plain_type(full), len(full), len(column) - len(full)), key


def test_schemas_are_registered_and_replaced(spark):
    location = fresh_dir(spark, "schemas")
    for kind in ("bigint", "date"):
        schemas = spark.createDataFrame([(90, 1, "id", kind), (90, 2, "the name ", "string")], "subjob_id long, position int, column_name string, data_type string")
        register_schemas(spark, schemas, location)
        assert [(f.name, f.dataType.simpleString()) for f in spark.table("feed_90").schema] == [("id", kind), ("the name ", "string")]
        assert spark.table("feed_90").count() == 0
    spark.sql("DROP TABLE feed_90")
    spark.sql("CREATE TABLE feed_90 (x int) USING parquet")
    with pytest.raises(ValueError):
        register_schemas(spark, schemas, location)
    spark.sql("DROP TABLE feed_90")


def test_names_that_no_table_takes():
    assert table_schema([("a", "date"), ("", "date"), ("A", "date")]).names == ["a", "_2", "A_3"]
