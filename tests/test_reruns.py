"""Run ids, audit rows and optional tables in the cases that a second run meets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from feedgate.operators.history import audit_history_clean, job_status_board, merge_status
from feedgate.operators.runs import AUDIT_COLUMNS, AuditStore, RunPlan, append_new, execute_plan, next_run_id
from feedgate.plans import jobs
from feedgate.session import fresh_dir, lasting_dir
from feedgate.sources.tables import Landing


def test_over_long_run_ids_are_ignored(spark):
    day = dt.date(2024, 3, 10)
    feeds = spark.createDataFrame([(1, day)], "subjob_id long, batch_rundate date")
    history = spark.createDataFrame([("1", "2024-03-10", "4"), ("1", "2024-03-10", "9" * 23), ("9" * 23, "2024-03-10", "8")], "subjob_id string, batch_rundate string, job_runid string")
    assert [r["next_runid"] for r in next_run_id(feeds, history).collect()] == [5]


@pytest.mark.parametrize("name", [" bad.csv ", "line\nbreak\r\n.csv", 'back\\slash\\\nn\\\\n "quoted\\",x', "\\"])
def test_audit_rows_keep_white_space_in_file_names(spark, name):
    day = dt.date(2024, 3, 10)
    row = dict.fromkeys(AUDIT_COLUMNS, 1) | {
        "file_name": name, "comments": " x ", "validation_rule": "check_data_file", "validation_result": "Fail",
        "batch_rundate": day, "batchdate": day,
    }
    store = AuditStore(spark, fresh_dir(spark, "audit-test"))
    store.append(spark.createDataFrame([tuple(row.values())], list(row)))
    (got,) = store.rows().collect()
    assert (got["file_name"], got["comments"]) == (row["file_name"], row["comments"])


def test_an_absent_optional_table_is_empty(spark, tmp_path):
    assert jobs.catalog_scan(spark, str(tmp_path), "audit_results", optional=True).count() == 0


def test_a_bad_file_delivered_again_is_moved_again(spark, tmp_path):
    moves = spark.createDataFrame([(1, "in/bad.csv", "quarantine/in/bad.csv", "BAD_DATE")], "subjob_id long, source_key string, dest_key string, reason string")
    rows = spark.createDataFrame([], AuditStore(spark, fresh_dir(spark, "none")).rows().schema)
    alerts = spark.createDataFrame([], "subjob_id long")
    store, logs = AuditStore(spark, fresh_dir(spark, "audit-test")), fresh_dir(spark, "logs")
    delivered, moved = tmp_path / "in/bad.csv", tmp_path / "quarantine/in/bad.csv"
    delivered.parent.mkdir()
    for text in ("first", "second"):
        delivered.write_text(text)
        plan = RunPlan.write(spark, fresh_dir(spark, "plans"), rows, moves, alerts)
        for _ in range(2):  # carrying out a plan again changes nothing
            execute_plan(plan, store, f"{logs}/moves", f"{logs}/alerts", f"file://{tmp_path}")
        assert not delivered.exists() and moved.read_text() == text
    assert spark.read.parquet(f"{logs}/moves").count() == 2


@pytest.mark.parametrize("job", [jobs.audit_log, jobs.validate_feed_run])
def test_a_second_run_returns_the_same_rows_with_the_next_run_id(spark, sf001, job):
    first = rows_of_spark(job(spark, sf001).withColumn("job_runid", F.col("job_runid") + 1))
    assert first and rows_of_spark(job(spark, sf001)) == first


@pytest.mark.parametrize("job, table", [(jobs.failure_alerts, "alerts-table"), (jobs.feed_config_validation, "config-quarantine")])
def test_a_repeated_report_adds_nothing_twice_to_its_table(spark, sf01, job, table):
    rows = job(spark, sf01).count()
    job(spark, sf01)
    assert rows and spark.read.parquet(lasting_dir(spark, table, sf01)).count() == rows


def test_new_rows_with_nulls_are_added_once(spark):
    path = fresh_dir(spark, "append-test")
    for last in (2, 3):
        append_new(spark.createDataFrame([(1, None), (last, "x")], "a long, b string"), path)
    assert rows_of_spark(spark.read.parquet(path)) == {(1, None): 1, (2, "x"): 1, (3, "x"): 1}


def test_later_runs_merge_into_the_status_board(spark, sf01):
    clean = audit_history_clean(Landing.from_parquet(spark, sf01).history)
    early = F.col("job_runid") <= 1
    merged = merge_status(job_status_board(clean.where(early)), clean.where(~early))
    assert rows_of_spark(merged) == rows_of_spark(job_status_board(clean))
