"""The rule suite on small hand-built feeds: order, stopping, quarantine and policies.

The feeds, files and lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from feedgate.operators import rules, runs

FEEDS = (
    "subjob_id bigint, job_name string, source_folder string, source_prefix string, source_extension string, "
    "trigger_prefix string, trigger_extension string, date_format string, headers string, invoice_month string, "
    "invoice_month_format string, invoice_month_diff int, batch_rundate date"
)
RULES = "rule_id bigint, subjob_id bigint, validation_rule string, active_flag string"
OBJECTS = "object_key string, size_bytes bigint, last_modified timestamp, etag string, storage_class string"
LINES = "object_key string, line_no bigint, line string"
AS_OF = dt.date(2024, 12, 31)


def _feed(i, folder, headers="a|b", invoice="202402", run=dt.date(2024, 3, 10)):
    return (i, f"qz-p-job{i}", folder, "sales_", ".csv", "sales_", ".trg", "yyyyMMdd", headers, invoice, "yyyyMM", 1, run)


@pytest.fixture(scope="module")
def landing(spark):
    feeds = spark.createDataFrame(
        [_feed(1, "f1"), _feed(2, "f2"), _feed(3, "f3"), _feed(4, "f4")], FEEDS
    )
    rule_rows = [
        (10, 1, "check_trigger_file", "y"),
        (20, 1, "check_data_file", "y"),
        (30, 1, "check_header", "y"),
        (40, 1, "check_file_size", "y"),
        (50, 1, "check_invoice_month", "y"),
        # Content rule first, an unknown rule, and an inactive rule.
        (1, 2, "check_header", "y"),
        (2, 2, "check_trigger_file", "y"),
        (3, 2, "not_a_rule", "y"),
        (10, 2, "check_invoice_month", "Y"),
        (9, 3, "check_data_file", "y"),
        (10, 3, "check_trigger_file", "y"),
        (11, 3, "check_invoice_month", "y"),
        (1, 4, "check_header", "y"),
        (2, 4, "check_invoice_month", "y"),
    ]
    rule_df = spark.createDataFrame(rule_rows, RULES)
    t = dt.datetime(2024, 3, 10, 6, 0)
    objects = spark.createDataFrame(
        [
            ("f1/", 0, t, "e0", "STANDARD"),
            ("f1/sales_x20240105.csv", 40, t, "e1", "STANDARD"),
            ("f1/sales_x20241305.csv", 20, t, "e2", "STANDARD"),
            ("f1/sales_x20240105.trg", 30, t, "e3", "STANDARD"),
            ("f3/sales_x20240229.csv", 10, t, "e4", "STANDARD"),
            ("f4/sales_x20240101.csv", 10, t, "e5", "STANDARD"),
            ("f4/sales_x20240102.csv", 10, t, "e6", "STANDARD"),
        ],
        OBJECTS,
    )
    lines = spark.createDataFrame(
        [
            ("f1/sales_x20240105.csv", 1, "﻿a,b\r"),
            ("f1/sales_x20240105.csv", 2, "1,2"),
            ("f1/sales_x20240105.csv", 3, '"x'),
            ("f1/sales_x20240105.csv", 4, 'y",3'),
            ("f1/sales_x20240105.csv", 5, "   "),
            ("f1/sales_x20241305.csv", 1, "a,b"),
            ("f1/sales_x20241305.csv", 2, "1,2"),
            ("f1/sales_x20240105.trg", 1, "sales_x20240105.csv|2"),
            ("f1/sales_x20240105.trg", 2, "sales_x20241305.csv| 1 "),
            ("f3/sales_x20240229.csv", 1, "a,b"),
            ("f4/sales_x20240101.csv", 1, '"a","b"'),
            ("f4/sales_x20240101.csv", 2, "1,2"),
            ("f4/sales_x20240102.csv", 1, "A,B"),
            ("f4/sales_x20240102.csv", 2, "1,2"),
        ],
        LINES,
    )
    return feeds, rule_df, objects, lines


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_findings_in_order_up_to_first_failure(landing):
    feeds, rule_df, objects, lines = landing
    got = rules.validate_feeds(feeds, rule_df, objects, lines, AS_OF)
    want = [
        (1, 10, "sales_x20240105.trg", True, "NAME_OK", None, None),
        (1, 20, "sales_x20241305.csv", False, "BAD_DATE", None, None),
        (1, 20, None, True, "DATA_FILES_OK", None, None),
        # The badly named file is quarantined and not seen by the content rules.
        (1, 30, "sales_x20240105.csv", True, "HEADER_OK", None, 2),
        (1, 40, "sales_x20240105.csv", True, "COUNT_OK", 2, 2),
        (1, 50, None, True, "MONTH_OK", None, None),
        # The content rule comes first and finds no data file: the feed stops there.
        (2, 1, None, False, "NO_DATA_FILES", None, None),
        (3, 9, None, True, "DATA_FILES_OK", None, None),
        (3, 10, None, False, "NO_TRIGGER", None, None),
        (4, 1, "sales_x20240101.csv", True, "HEADER_OK", None, 1),
        (4, 1, "sales_x20240102.csv", False, "BAD_HEADER", None, 1),
        (4, 2, None, True, "MONTH_OK", None, None),
    ]
    cols = ("subjob_id", "rule_id", "file_name", "passed", "reason", "source_cnt", "target_cnt")
    assert _rows(got, *cols) == sorted(want, key=repr)


def test_all_policy_fails_a_content_rule_with_any_failed_file(landing):
    feeds, rule_df, objects, lines = landing
    got = rules.validate_feeds(feeds, rule_df, objects, lines, AS_OF, policy=rules.ALL)
    feed4 = _rows(got.where("subjob_id = 4"), "rule_id", "reason")
    assert feed4 == [(1, "BAD_HEADER"), (1, "HEADER_OK")]


def test_verdicts_and_stop_rule(landing):
    feeds, rule_df, objects, lines = landing
    findings = rules.validate_feeds(feeds, rule_df, objects, lines, AS_OF)
    stops = _rows(rules.first_failed_rule(feeds, findings), "subjob_id", "stop_rule_id", "rules_reached", "passed_all")
    assert stops == [(1, None, 5, True), (2, 1, 1, False), (3, 10, 2, False), (4, None, 2, True)]
    verdicts = _rows(rules.rule_verdicts(findings).where("subjob_id = 1 AND rule_id = 20"), "passed", "findings", "fails")
    assert verdicts == [(True, 2, 1)]


def test_quarantine_and_alerts(landing, spark):
    feeds, rule_df, objects, lines = landing
    findings = rules.validate_feeds(feeds, rule_df, objects, lines, AS_OF)
    moves = _rows(runs.quarantine_moves(feeds, findings), "source_key", "dest_key", "reason")
    assert moves == [("f1/sales_x20241305.csv", "invalid-data/f1/sales_x20241305.csv", "BAD_DATE")]
    survivors = _rows(runs.surviving_files(feeds, objects, runs.quarantine_moves(feeds, findings)), "object_key")
    assert ("f1/sales_x20241305.csv",) not in survivors and ("f1/sales_x20240105.csv",) in survivors
    history = spark.createDataFrame(
        [("10", "1", "2024-03-10", "4", "check_trigger_file", "Pass", "", "", "NAME_OK", "2024-03-10"),
         ("rule_id", "subjob_id", "batch_rundate", "job_runid", "validation_rule", "validation_result",
          "source_cnt", "target_cnt", "comments", "2024-03-10")],
        ",".join(f"{c} string" for c in ("rule_id", "subjob_id", "batch_rundate", "job_runid", "validation_rule",
                                           "validation_result", "source_cnt", "target_cnt", "comments", "batchdate")),
    )
    ids = runs.next_run_id(feeds, history, AS_OF)
    assert _rows(ids, "subjob_id", "next_runid") == [(1, 5), (2, 1), (3, 1), (4, 1)]
    alerts = _rows(runs.failure_alerts(feeds, findings, ids), "subjob_id", "rule_id", "file_name", "reason", "job_runid")
    assert alerts == sorted([(1, 20, "sales_x20241305.csv", "BAD_DATE", 5), (3, 10, None, "NO_TRIGGER", 1)], key=repr)
