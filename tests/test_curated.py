"""Checks on curated records, on small rows made up for the test."""

from __future__ import annotations

from feedgate.operators.curated import curated_files, curated_validation
from feedgate.plans import jobs


def test_values_are_counted_and_a_file_without_records_shows(spark):
    records = spark.createDataFrame(
        [(1, "a.csv", 1, {"x": " v", "y": ""}), (1, "a.csv", 2, {"x": "v", "y": None}), (2, "c.csv", 1, {"x": "v"})],
        "subjob_id long, file_name string, record_no long, fields map<string,string>",
    )
    # b.csv was accepted with three records, none of which arrived.
    counts = spark.createDataFrame([(1, "a.csv", 2), (1, "b.csv", 3), (2, "c.csv", 1)], "subjob_id long, file_name string, row_cnt long")
    got = {(r["subjob_id"], r["column_name"]): tuple(r)[2:] for r in curated_validation(records, counts).collect()}
    assert got == {
        (1, "x"): (2, 0, 1, 0.0, 2, 5, False),
        (1, "y"): (2, 2, 0, 1.0, 2, 5, False),
        (2, "x"): (1, 0, 0, 0.0, 1, 1, True),
    }


def test_missing_repeated_and_surplus_records_show_per_file(spark):
    stored = [("a.csv", 1), ("a.csv", 1), ("a.csv", 3), ("a.csv", 5), ("b.csv", 1), ("d.csv", 1)]
    curated = spark.createDataFrame([(1, *r) for r in stored], "subjob_id long, file_name string, record_no long")
    counts = spark.createDataFrame([(1, "a.csv", 4), (1, "b.csv", 1), (1, "c.csv", 2)], "subjob_id long, file_name string, row_cnt long")
    got = {r["file_name"]: tuple(r)[2:] for r in curated_files(curated, counts).collect()}
    assert got == {
        "a.csv": (True, 4, 4, 2, 1, 1, False),
        "b.csv": (True, 1, 1, 0, 0, 0, True),
        "c.csv": (True, 0, 2, 2, 0, 0, False),
        "d.csv": (False, 1, 0, 0, 0, 1, False),
    }


def test_the_stored_records_are_checked(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/curated_records.parquet")
    files = jobs.curated_validation(spark, sf001).filter("column_name IS NULL").collect()
    assert sum(r["records"] for r in files) == stored.count()
    assert len(files) == len({(r["subjob_id"], r["file_name"]) for r in files})
