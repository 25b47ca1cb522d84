"""Jobs over a folder of tables: each reads what it needs and returns one report.

Every function here takes a ``SparkSession`` and the folder holding the
Parquet tables (``feed_config``, ``validation_rules``, ``landing_objects``,
``object_lines``, ``audit_results``) and returns a lazy DataFrame, so that the
same job runs in a notebook, a scheduled run or a test.  The work itself lives
in :mod:`feedgate.operators`; these wrappers only choose inputs and defaults.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate import codes
from feedgate.operators import (
    analysis,
    checks,
    curated,
    curation,
    history,
    inventory,
    manifest,
    names,
    records,
    risk,
    rules,
    runs,
    schemas,
)
from feedgate.operators.joins import join_to_listing
from feedgate.operators.records import FILE_KEY
from feedgate.plans import validation_run
from feedgate.sources import catalog
from feedgate.sources.commits import CommitLog
from feedgate.session import fresh_dir, lasting_dir, written
from feedgate.sources.tables import CURATED, CURATED_SCHEMA, HISTORY, HISTORY_SCHEMA, LINES, OBJECTS, Landing, read_stream, register_tables, table_path
from feedgate.streaming import streams

AS_OF = codes.DEFAULT_AS_OF


def _landing(spark: SparkSession, base: str) -> Landing:
    return Landing.from_parquet(spark, base)


def _clean_history(spark: SparkSession, base: str) -> DataFrame:
    return history.audit_history_clean(_landing(spark, base).history)


# Listing and naming


def file_inventory(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return inventory.file_inventory(t.feeds, t.objects)


def classify_files(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return inventory.classify_files(t.feeds, t.objects)


def validate_dates(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    t = _landing(spark, base)
    return names.validate_dates(t.feeds, t.objects, as_of)


def check_file_names(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    t = _landing(spark, base)
    return names.check_file_names(t.feeds, t.objects, as_of)


def file_name_dates(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    t = _landing(spark, base)
    return names.file_name_dates(t.feeds, t.objects, as_of)


def late_uploads(spark: SparkSession, base: str, lag_hours: int = 48) -> DataFrame:
    t = _landing(spark, base)
    return names.late_uploads(t.feeds, t.objects, lag_hours)


# The five checks


def check_trigger_file(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    t = _landing(spark, base)
    return checks.check_trigger_file(t.feeds, t.objects, as_of)


def check_data_files(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    t = _landing(spark, base)
    return checks.check_data_files(t.feeds, t.objects, as_of)


def check_headers(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return checks.check_headers(t.feeds, t.objects, t.lines)


def check_non_empty(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return checks.check_non_empty(t.feeds, t.objects, t.lines)


def reconcile_counts(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return checks.reconcile_counts(t.feeds, t.objects, t.lines)


def check_invoice_month(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return checks.check_invoice_month(_landing(spark, base).feeds, as_of)


def check_invoice_month_calendar(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return checks.check_invoice_month_calendar(_landing(spark, base).feeds, as_of)


# Reading file contents


def csv_scan(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return records.csv_scan(t.feeds, t.objects, t.lines)


def manifest_parse(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return manifest.manifest_parse(t.feeds, t.objects, t.lines)


def delivery_completeness(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return manifest.delivery_completeness(t.feeds, t.objects, t.lines)


def file_row_counts(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return records.file_row_counts(t.feeds, t.objects, t.lines)


def crawl_feed_schemas(spark: SparkSession, base: str, database: str = "default") -> DataFrame:
    """Each feed's columns and types from all its records, registered as catalog tables of ``database``."""
    t = _landing(spark, base)
    found = written(schemas.crawl_feed_schemas(t.feeds, t.objects, t.lines), "schemas")
    schemas.register_schemas(spark, found, fresh_dir(spark, "feed-tables"), database)
    return found


# Rule suite


def active_rules(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return rules.active_rules(t.feeds, t.rules)


def validate_feeds(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    t = _landing(spark, base)
    return rules.validate_feeds(t.feeds, t.rules, t.objects, t.lines, as_of)


def validate_feeds_all_policy(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    t = _landing(spark, base)
    return rules.validate_feeds(t.feeds, t.rules, t.objects, t.lines, as_of, policy=rules.ALL)


def rule_verdicts(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return rules.rule_verdicts(validate_feeds(spark, base, as_of))


def first_failed_rule(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    t = _landing(spark, base)
    return rules.first_failed_rule(t.feeds, validate_feeds(spark, base, as_of))


# Run outputs without side effects


def next_run_id(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    t = _landing(spark, base)
    return runs.next_run_id(t.feeds, t.history, as_of)


def claim_run_ids(spark: SparkSession, base: str, callers: int = 4, as_of: _dt.date = AS_OF) -> DataFrame:
    """Run ids for ``callers`` runs of every feed that start at the same moment, one row per claim."""
    t = _landing(spark, base)
    claims = fresh_dir(spark, "claims")

    def claim(caller: int) -> DataFrame:
        return runs.claim_run_ids(t.feeds, t.history, CommitLog(spark, claims), as_of).select(
            "subjob_id", F.lit(caller).alias("caller"), "run_date", F.col("next_runid").alias("job_runid")
        )

    with ThreadPoolExecutor(callers) as pool:
        return reduce(DataFrame.union, pool.map(claim, range(1, callers + 1)))


def backfill_run_ids(spark: SparkSession, base: str, rounds: int = 3, as_of: _dt.date = AS_OF) -> DataFrame:
    t = _landing(spark, base)
    return runs.backfill_run_ids(t.feeds, t.history, rounds, as_of)


def quarantine_moves(
    spark: SparkSession, base: str, as_of: _dt.date = AS_OF, landing_root: str | None = None
) -> DataFrame:
    """The moves of rejected files to quarantine, carried out below ``landing_root`` when one is given."""
    t = _landing(spark, base)
    moves = written(runs.quarantine_moves(t.feeds, validate_feeds(spark, base, as_of)), "moves")
    if landing_root is not None:
        runs.move_objects(moves, landing_root)
    return moves


def surviving_files(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    t = _landing(spark, base)
    return runs.surviving_files(t.feeds, t.objects, quarantine_moves(spark, base, as_of))


def failure_alerts(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """The alerts of the next run, added to the lasting alerts table of ``base``."""
    t = _landing(spark, base)
    findings = validate_feeds(spark, base, as_of)
    alerts = written(runs.failure_alerts(t.feeds, findings, runs.next_run_id(t.feeds, t.history, as_of)), "alerts")
    runs.append_new(alerts, lasting_dir(spark, "alerts-table", base))
    return alerts


def ingest_ready_records(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Accepted records, written per feed to a new raw ingestion area and read back from it."""
    t = _landing(spark, base)
    # Validation counts the records of these blocks, ingestion then finds each line's record by them.
    text = records.file_lines(records.data_files(t.feeds, t.objects), t.lines)
    blocks = written(records.record_blocks(text), "record-blocks")
    return _ingest(t, _accepted_files(t, as_of, blocks), blocks)


def _accepted_files(t: Landing, as_of: _dt.date, blocks: DataFrame | None = None) -> DataFrame:
    findings = written(rules.validate_feeds(t.feeds, t.rules, t.objects, t.lines, as_of, blocks=blocks), "findings")
    return written(analysis.accepted_files(t.feeds, t.objects, findings), "accepted-files")


def _ingest(t: Landing, accepted: DataFrame, blocks: DataFrame) -> DataFrame:
    ready = analysis.ingest_ready_records(t.feeds, accepted, t.lines, blocks)
    area = fresh_dir(ready.sparkSession, "raw-records")
    ready.write.partitionBy("subjob_id").parquet(area)
    return ready.sparkSession.read.schema(ready.schema).parquet(area).select(*ready.columns)


# Landing zone and configuration reports


def feed_readiness(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return analysis.feed_readiness(t.feeds, t.objects)


def missing_deliveries(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return analysis.missing_deliveries(t.feeds, t.objects, t.lines)


def stray_objects(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return analysis.stray_objects(t.feeds, t.objects)


def unconfigured_folders(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return analysis.unconfigured_folders(t.feeds, t.objects)


def rule_config_anomalies(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return analysis.rule_config_anomalies(t.feeds, t.rules)


def feed_config_validation(spark: SparkSession, base: str) -> DataFrame:
    """Issues per feed; the flagged feed rows are added to the lasting config quarantine of ``base``."""
    feeds = _landing(spark, base).feeds
    issues = analysis.feed_config_validation(feeds)
    flagged = feeds.join(issues, "subjob_id")
    runs.append_new(flagged, lasting_dir(spark, "config-quarantine", base))
    return issues


def record_volume_by_feed(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return analysis.record_volume_by_feed(t.feeds, t.objects, t.lines)


def manifest_totals(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return analysis.manifest_totals(t.feeds, t.objects, t.lines)


def record_count_outliers(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return analysis.record_count_outliers(t.feeds, t.objects, t.lines)


def header_variants(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return analysis.header_variants(t.feeds, t.objects, t.lines)


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return analysis.duplicate_deliveries(t.feeds, t.objects, t.lines)


def duplicate_records(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return analysis.duplicate_records(analysis.feed_records(t.feeds, t.objects, t.lines))


def ragged_records(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return analysis.ragged_records(t.feeds, analysis.feed_records(t.feeds, t.objects, t.lines))


def approx_distinct_records_per_feed(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return analysis.approx_distinct_records_per_feed(analysis.feed_records(t.feeds, t.objects, t.lines))


def approx_records_per_file_quantiles(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return analysis.approx_records_per_file_quantiles(records.file_row_counts(t.feeds, t.objects, t.lines))


# Audit history reports


def audit_history_clean(spark: SparkSession, base: str) -> DataFrame:
    return _clean_history(spark, base)


def latest_run_findings(spark: SparkSession, base: str) -> DataFrame:
    return history.latest_run_findings(_clean_history(spark, base))


def run_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    return history.run_outcome_summary(_clean_history(spark, base))


def backfill_runs(spark: SparkSession, base: str) -> DataFrame:
    return history.backfill_runs(_clean_history(spark, base))


def daily_validation_trend(spark: SparkSession, base: str) -> DataFrame:
    return history.daily_validation_trend(_clean_history(spark, base))


def consecutive_failures(spark: SparkSession, base: str) -> DataFrame:
    return history.consecutive_failures(_clean_history(spark, base))


def orphan_audit_feeds(spark: SparkSession, base: str) -> DataFrame:
    t = _landing(spark, base)
    return history.orphan_audit_feeds(t.feeds, history.audit_history_clean(t.history))


def audit_runid_gaps(spark: SparkSession, base: str) -> DataFrame:
    return history.audit_runid_gaps(_clean_history(spark, base))


def audit_failure_rates(spark: SparkSession, base: str) -> DataFrame:
    return history.audit_failure_rates(_clean_history(spark, base))


def job_status_board(spark: SparkSession, base: str) -> DataFrame:
    return history.job_status_board(_clean_history(spark, base))


def audit_partition_catalog(spark: SparkSession, base: str) -> DataFrame:
    return history.audit_partition_catalog(_landing(spark, base).history)


# Catalog tables

PROFILED_TABLES = ("feed_config", "landing_objects", "orders", "embeddings")


def catalog_scan(
    spark: SparkSession, base: str, name: str = "validation_rules", optional: bool = False, schema: T.StructType | None = None
) -> DataFrame:
    """Table ``name`` of ``base`` loaded whole through the session catalog.

    An ``optional`` table that does not exist is empty and has the ``schema`` that the caller
    expects; the audit history's is known.
    """
    if schema is None and name == HISTORY:
        schema = HISTORY_SCHEMA
    if optional and schema is not None:
        catalog.optional_parquet(spark, table_path(base, name), schema).createOrReplaceTempView(name)
    else:
        register_tables(spark, base, (name,))
    return catalog.catalog_scan(spark, name, optional, schema)


def profile_catalog_table(spark: SparkSession, base: str, names_: tuple[str, ...] = PROFILED_TABLES) -> DataFrame:
    """Column profiles of several tables of ``base``, one row per column."""
    frames = [catalog.profile_table(spark, name, table_path(base, name)) for name in names_]
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out


# Runs with side effects


def _heaviest_feed(t: Landing) -> int:
    """The configured feed with the most objects in its folder (ties: lowest id)."""
    listed = inventory.file_inventory(t.feeds, t.objects).where("listing_error IS NULL")
    top = listed.groupBy("subjob_id").count().orderBy(F.desc("count"), "subjob_id").first()
    if top is None:
        return t.feeds.agg(F.min("subjob_id")).first()[0]
    return top["subjob_id"]


def validate_feed_run(
    spark: SparkSession, base: str, subjob_id: int | None = None, as_of: _dt.date = AS_OF
) -> DataFrame:
    """One feed's validation run, continuing this job's earlier runs over ``base``; returns its audit rows.

    Without ``subjob_id`` the feed with the most delivered objects is run.
    """
    t = _landing(spark, base)
    feed = _heaviest_feed(t) if subjob_id is None else subjob_id
    return validation_run.validate_feed_run(t, validation_run.RunTargets.lasting(spark, "feed-run", base), feed, as_of)


def run_validation_batch(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """All feeds' validation run, continuing this job's earlier runs over ``base``; returns its audit rows."""
    t = _landing(spark, base)
    return validation_run.run_validation_batch(t, validation_run.RunTargets.lasting(spark, "batch-run", base), as_of)


def audit_log(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Audit rows of a run, appended to this job's lasting audit table and read back from it."""
    t = _landing(spark, base)
    targets = validation_run.RunTargets.lasting(spark, "audit-log", base)
    rows = validation_run.run_validation_batch(t, targets, as_of)
    return targets.audit.rows().join(
        rows.select("subjob_id", "batch_rundate", "job_runid").distinct(),
        ["subjob_id", "batch_rundate", "job_runid"],
        "left_semi",
    ).select(*runs.AUDIT_COLUMNS)


# Streams, run until the input is exhausted


def stream_validate_arrivals(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Name findings of every listed candidate, checked as a stream of arrivals."""
    t = _landing(spark, base)
    root = fresh_dir(spark, "arrivals")
    arrivals = read_stream(spark, base, OBJECTS)
    streams.validate_arrivals(t.feeds, arrivals, f"{root}/sink", f"{root}/checkpoint", as_of).awaitTermination()
    return streams.arrivals_result(spark, f"{root}/sink")


def stream_record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Record counts per data file, maintained as file lines stream in."""
    t = _landing(spark, base)
    root = fresh_dir(spark, "counts")
    lines = read_stream(spark, base, LINES)
    streams.record_counts(t.feeds, t.objects, lines, f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return streams.counts_result(spark, f"{root}/sink")


def stream_audit_status(spark: SparkSession, base: str) -> DataFrame:
    """Per-feed pass and fail counts, kept as audit rows stream in."""
    root = fresh_dir(spark, "status")
    rows = read_stream(spark, base, HISTORY)
    streams.audit_status(rows, f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return streams.status_result(spark, f"{root}/sink")


# Curated stage and risk


def curated_validation(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Checks on the stored curated records: a row per feed and column, and a row per file.

    Rows of files have no ``column_name``.  Without a table of curated records,
    every record of the accepted files is missing.
    """
    t = _landing(spark, base)
    # Files are taken from the listing, so that one whose records were all lost still counts.
    counts = records.file_row_counts(t.feeds, t.objects, t.lines).join(_accepted_files(t, as_of), FILE_KEY, "left_semi")
    counts = written(counts, "accepted-counts")
    stored = catalog.optional_parquet(spark, table_path(base, CURATED), CURATED_SCHEMA)
    bound = join_to_listing(stored, t.feeds.select("subjob_id", "headers"), "subjob_id").withColumn(
        "fields", analysis.bind_fields(F.col("fields"), F.col("headers"))
    )
    columns = curated.curated_validation(bound, counts)
    return columns.unionByName(curated.curated_files(stored, counts), allowMissingColumns=True)


def refresh_curated_records(spark: SparkSession, base: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """The curated area after the records of all accepted files were brought up to date in it."""
    t = _landing(spark, base)
    stored = catalog.optional_parquet(spark, table_path(base, CURATED), CURATED_SCHEMA)
    area = curation.CuratedArea(stored, fresh_dir(spark, "curated"))
    accepted = _accepted_files(t, as_of).join(t.objects.select("object_key", "etag"), "object_key")
    area.refresh(t.feeds, accepted, t.lines)
    return area.rows()


def failure_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Per feed, the risk that its next run fails, with a held-out check on its latest date."""
    return risk.failure_risk_model(_clean_history(spark, base))
