"""Deliveries judged by their own triggers, and chained runs from catalog tables."""

import datetime as dt
import re
import uuid

from pyspark.sql import functions as F

from feedgate.operators.inventory import classified_objects
from feedgate.operators.records import file_row_counts
from feedgate.operators.manifest import delivery_completeness
from feedgate.operators.runs import next_run_id, quarantine_moves
from feedgate.operators.rules import first_failed_rule, validate_feeds
from feedgate.plans import validation_run
from feedgate.sources.tables import Landing

FEEDS = "subjob_id long, source_folder string, source_extension string, trigger_extension string"


def judged(listed, counts, text):
    """Every trigger's row by reading its lines one by one; listed: (feed, name) to (is_trigger, is_data, key, time)."""
    out = set()
    for (feed, trigger), (is_trigger, _, key, time) in listed.items():
        if not is_trigger:
            continue
        declared = {}
        for line in text.get(key, []):
            line = line.removesuffix("\r")
            if line.strip():
                name, *rest = line.split("|")
                count = rest[0].strip() if rest else ""
                declared[name] = int(count) if re.fullmatch("[+-]?[0-9]+", count) else None
        arrived = [n for n in declared if (feed, n) in listed]
        matched = [n for n in arrived if listed[feed, n][1] and declared[n] == counts[feed, n]]
        complete = bool(declared) and len(matched) == len(declared)
        ready = max([time, *(listed[feed, n][3] for n in arrived)]) if complete else None
        out.add((feed, trigger, len(declared), len(arrived), len(matched), complete, ready))
    return out


def check(feeds, objects, lines):
    listed = {(r["subjob_id"], r["file_name"]): (r["is_trigger"], r["is_data"], r["object_key"], r["last_modified"]) for r in classified_objects(feeds, objects).collect()}
    counts = {(r["subjob_id"], r["file_name"]): r["row_cnt"] for r in file_row_counts(feeds, objects, lines).collect()}
    text = {}
    for r in lines.orderBy("object_key", "line_no").collect():
        text.setdefault(r["object_key"], []).append(r["line"])
    got = list(map(tuple, delivery_completeness(feeds, objects, lines).collect()))
    assert len(got) == len(set(got)) and set(got) == judged(listed, counts, text)
    return {r[1]: r for r in got}


def test_deliveries_of_made_up_files(spark):
    feeds = spark.createDataFrame([(1, "f", ".csv", ".trg")], FEEDS)
    text = {
        "a.csv": ["h", "1", "2"], "b.csv": ["h"], "zero.csv": [], "odd.txt": ["h", "1"],
        "1.trg": ["a.csv|2", "b.csv|0\r", "", "zero.csv| 0 "], "2.trg": ["a.csv|7", "a.csv|2|x"], "3.trg": ["a.csv|2", "never.csv|0"],
        "4.trg": ["odd.txt|1"], "5.trg": [], "6.trg": ["  "], "7.trg": ["b.csv|x"],
    }
    objects = spark.createDataFrame(
        [(f"f/{n}", 1, dt.datetime(2024, 1, i + 1)) for i, n in enumerate(text)], "object_key string, size_bytes long, last_modified timestamp"
    )
    lines = spark.createDataFrame([(f"f/{n}", i, x) for n, t in text.items() for i, x in enumerate(t, 1)], "object_key string, line_no long, line string")
    got = check(feeds, objects, lines)
    assert [n for n, r in sorted(got.items()) if r[5]] == ["1.trg", "2.trg"] and len(got) == 7


def test_deliveries_of_the_given_tables(spark, sf01):
    t = Landing.from_parquet(spark, sf01)
    check(t.feeds, t.objects, t.lines)


def test_two_runs_from_catalog_tables(spark, sf001):
    t = Landing.from_parquet(spark, sf001)
    database = f"test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database}")
    t.feeds.write.saveAsTable(f"{database}.feeds")
    t.rules.write.saveAsTable(f"{database}.rules")
    names = [f"{database}.{n}" for n in ("feeds", "rules", "history")]
    got = validation_run.catalog_validation_runs(spark, *names, t.objects, t.lines, validation_run.RunTargets.fresh(spark)).collect()
    # The history table did not exist, so ids start at 1.
    empty = spark.table(names[2]).limit(0)
    objects, want = t.objects, set()
    for number in (1, 2):
        findings = validate_feeds(t.feeds, t.rules, objects, t.lines)
        dates = {r["subjob_id"]: r["run_date"] for r in next_run_id(t.feeds, empty).collect()}
        stops = {r["subjob_id"]: r["stop_rule_id"] for r in first_failed_rule(t.feeds, findings).collect()}
        for r in findings.groupBy("subjob_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("passed")).alias("fails")).collect():
            want.add((number, r["subjob_id"], dates[r["subjob_id"]], number, r["n"], r["fails"], stops[r["subjob_id"]]))
        moved = [r["source_key"] for r in quarantine_moves(t.feeds, findings).collect()]
        objects = objects.where(~F.col("object_key").isin(moved))
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert spark.table(names[2]).count() == sum(r[4] for r in want)
