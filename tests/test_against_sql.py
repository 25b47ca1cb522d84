"""Every report that plain SQL can state is compared row for row with that SQL.

The statements live beside the code (``history_sql``, ``landing_sql``) and run
in DuckDB over the same Parquet tables: the regular test tables and the small
odd copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from feedgate.operators import history_sql, landing_sql
from feedgate.plans import jobs

from conftest import assert_same_rows, duck

CASES = {
    "file_inventory": (jobs.file_inventory, landing_sql.FILE_INVENTORY),
    "classify_files": (jobs.classify_files, landing_sql.CLASSIFY_FILES),
    "validate_dates": (jobs.validate_dates, landing_sql.VALIDATE_DATES),
    "check_file_names": (jobs.check_file_names, landing_sql.CHECK_FILE_NAMES),
    "check_data_files": (jobs.check_data_files, landing_sql.CHECK_DATA_FILES),
    "check_trigger_file": (jobs.check_trigger_file, landing_sql.CHECK_TRIGGER_FILE),
    "feed_readiness": (jobs.feed_readiness, landing_sql.FEED_READINESS),
    "stray_objects": (jobs.stray_objects, landing_sql.STRAY_OBJECTS),
    "unconfigured_folders": (jobs.unconfigured_folders, landing_sql.UNCONFIGURED_FOLDERS),
    "active_rules": (jobs.active_rules, landing_sql.ACTIVE_RULES),
    "rule_config_anomalies": (jobs.rule_config_anomalies, landing_sql.RULE_CONFIG_ANOMALIES),
    "feed_config_validation": (jobs.feed_config_validation, landing_sql.FEED_CONFIG_VALIDATION),
    "check_invoice_month": (jobs.check_invoice_month, landing_sql.CHECK_INVOICE_MONTH),
    "check_invoice_month_calendar": (jobs.check_invoice_month_calendar, landing_sql.CHECK_INVOICE_MONTH_CALENDAR),
    "manifest_parse": (jobs.manifest_parse, landing_sql.MANIFEST_PARSE),
    "file_name_dates": (jobs.file_name_dates, landing_sql.FILE_NAME_DATES),
    "late_uploads": (jobs.late_uploads, landing_sql.LATE_UPLOADS),
    "missing_deliveries": (jobs.missing_deliveries, landing_sql.MISSING_DELIVERIES),
    "audit_history_clean": (jobs.audit_history_clean, history_sql.AUDIT_HISTORY_CLEAN),
    "latest_run_findings": (jobs.latest_run_findings, history_sql.LATEST_RUN_FINDINGS),
    "run_outcome_summary": (jobs.run_outcome_summary, history_sql.RUN_OUTCOME_SUMMARY),
    "backfill_runs": (jobs.backfill_runs, history_sql.BACKFILL_RUNS),
    "daily_validation_trend": (jobs.daily_validation_trend, history_sql.DAILY_VALIDATION_TREND),
    "consecutive_failures": (jobs.consecutive_failures, history_sql.CONSECUTIVE_FAILURES),
    "orphan_audit_feeds": (jobs.orphan_audit_feeds, history_sql.ORPHAN_AUDIT_FEEDS),
    "audit_runid_gaps": (jobs.audit_runid_gaps, history_sql.AUDIT_RUNID_GAPS),
    "audit_failure_rates": (jobs.audit_failure_rates, history_sql.AUDIT_FAILURE_RATES),
    "job_status_board": (jobs.job_status_board, history_sql.JOB_STATUS_BOARD),
    "audit_partition_catalog": (jobs.audit_partition_catalog, history_sql.AUDIT_PARTITION_CATALOG),
    "next_run_id": (jobs.next_run_id, history_sql.NEXT_RUN_ID),
    "backfill_run_ids": (jobs.backfill_run_ids, history_sql.BACKFILL_RUN_IDS),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_matches_sql(spark, request, name, tables):
    base = request.getfixturevalue(tables)
    job, sql = CASES[name]
    assert_same_rows(job(spark, base), duck(base), sql)
