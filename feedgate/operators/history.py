"""The audit history: cleaning it and reporting on past validation runs.

Audit rows arrive as text, with a leaked header row at the start of every run,
some runs written twice and some lost.  :func:`audit_history_clean` turns them
into typed, distinct rows; every report builds on it.  A *run* is
``(subjob_id, batch_rundate, job_runid)``.

Reports aggregate runs first (one row per run) and only then per feed or date,
so each shuffle carries pre-reduced rows.  Per-feed ordered logic (streaks)
runs over one row per feed and date, never over raw audit rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate import codes

RUN_KEY = ["subjob_id", "batch_rundate", "job_runid"]

_INTEGER = r"^[+-]?[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def _iso_date(text: Column) -> Column:
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def audit_history_clean(history: DataFrame) -> DataFrame:
    """Typed, distinct audit rows; rows with non-integer ids or bad dates are dropped."""
    return audit_history_typed(history).distinct()


def audit_history_typed(history: DataFrame) -> DataFrame:
    """Typed audit rows, repeats kept; rows with non-integer ids or bad dates are dropped."""
    typed = history.select(
        _integer(F.col("rule_id")).alias("rule_id"),
        _integer(F.col("subjob_id")).alias("subjob_id"),
        _iso_date(F.col("batch_rundate")).alias("batch_rundate"),
        _integer(F.col("job_runid")).alias("job_runid"),
        "validation_rule",
        "validation_result",
        _integer(F.col("source_cnt")).alias("source_cnt"),
        _integer(F.col("target_cnt")).alias("target_cnt"),
        "comments",
        _iso_date(F.col("batchdate")).alias("batchdate"),
    )
    return typed.where(
        F.col("rule_id").isNotNull()
        & F.col("subjob_id").isNotNull()
        & F.col("job_runid").isNotNull()
        & F.col("batch_rundate").isNotNull()
        & F.col("batchdate").isNotNull()
    )


def latest_run_findings(clean: DataFrame) -> DataFrame:
    """Rows of the latest run (greatest run id) of each feed and batch date."""
    latest = clean.groupBy("subjob_id", "batch_rundate").agg(F.max("job_runid").alias("job_runid"))
    return clean.join(latest, RUN_KEY, "left_semi")


def _is_fail() -> Column:
    return F.col("validation_result") == F.lit(codes.FAIL)


def run_outcome_summary(clean: DataFrame) -> DataFrame:
    """One row per recorded run: findings, fails, failed, stop_rule_id, written_on."""
    return clean.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_if(_is_fail()).alias("fails"),
        (F.count_if(_is_fail()) > 0).alias("failed"),
        F.max(F.when(_is_fail(), F.col("rule_id"))).alias("stop_rule_id"),
        F.min("batchdate").alias("written_on"),
    )


def backfill_runs(clean: DataFrame) -> DataFrame:
    """Runs with rows written under a partition date other than their batch date."""
    return (
        clean.groupBy(*RUN_KEY)
        .agg(
            F.count_if(F.col("batchdate") != F.col("batch_rundate")).alias("moved"),
            F.max("batchdate").alias("batchdate"),
        )
        .where(F.col("moved") > 0)
        .select(*RUN_KEY, "batchdate", F.datediff("batchdate", "batch_rundate").cast("int").alias("days_late"))
    )


def daily_validation_trend(clean: DataFrame) -> DataFrame:
    """Runs, failed runs, feeds and reruns per batch date."""
    return run_outcome_summary(clean).groupBy("batch_rundate").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("failed").alias("failed_runs"),
        F.count_distinct("subjob_id").alias("feeds"),
        F.count_if(F.col("job_runid") > 1).alias("reruns"),
    )


def consecutive_failures(clean: DataFrame) -> DataFrame:
    """Each feed's longest streak of neighbouring failed batch dates (latest run per date).

    Gaps and islands: among a feed's dates in order, a failed date's position
    minus its position among failed dates is constant along a streak.
    """
    per_date = run_outcome_summary(latest_run_findings(clean)).select("subjob_id", "batch_rundate", "failed")
    by_feed = Window.partitionBy("subjob_id").orderBy("batch_rundate")
    by_outcome = Window.partitionBy("subjob_id", "failed").orderBy("batch_rundate")
    streaks = (
        per_date.withColumn("island", F.row_number().over(by_feed) - F.row_number().over(by_outcome))
        .where("failed")
        .groupBy("subjob_id", "island")
        .agg(
            F.count(F.lit(1)).alias("longest"),
            F.min("batch_rundate").alias("streak_start"),
            F.max("batch_rundate").alias("streak_end"),
        )
    )
    # Longest first; the earliest start breaks ties.
    best = F.max(F.struct(F.col("longest"), F.negative(F.unix_date("streak_start")).alias("neg_start"), "streak_end"))
    return streaks.groupBy("subjob_id").agg(best.alias("b")).select(
        "subjob_id",
        F.col("b.longest").cast("bigint").alias("longest"),
        F.date_from_unix_date(F.negative(F.col("b.neg_start"))).alias("streak_start"),
        F.col("b.streak_end").alias("streak_end"),
    )


def orphan_audit_feeds(feeds: DataFrame, clean: DataFrame) -> DataFrame:
    """Feeds in the audit history that are no longer configured."""
    return (
        clean.join(feeds.select("subjob_id"), "subjob_id", "left_anti")
        .groupBy("subjob_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("batch_rundate").alias("last_batch_rundate"))
    )


def audit_runid_gaps(clean: DataFrame) -> DataFrame:
    """Run ids missing from 1..max of each feed and batch date."""
    recorded = clean.select("subjob_id", "batch_rundate", "job_runid").distinct()
    bounds = recorded.groupBy("subjob_id", "batch_rundate").agg(F.max("job_runid").alias("max_runid"))
    expected = bounds.where(F.col("max_runid") >= 1).select(
        "subjob_id",
        "batch_rundate",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("max_runid"))).alias("job_runid"),
        "max_runid",
    )
    return expected.join(recorded, RUN_KEY, "left_anti").select(
        "subjob_id", "batch_rundate", F.col("job_runid").alias("missing_runid"), "max_runid"
    )


def audit_failure_rates(clean: DataFrame) -> DataFrame:
    """Per feed and rule name: runs that ran the rule, those where it failed, and the share."""
    per_run = clean.groupBy(*RUN_KEY, "validation_rule").agg(F.max(_is_fail().cast("int")).alias("failed"))
    return (
        per_run.groupBy("subjob_id", "validation_rule")
        .agg(F.count(F.lit(1)).alias("runs"), F.sum("failed").cast("bigint").alias("failed_runs"))
        .withColumn("fail_share", (F.col("failed_runs") / F.col("runs")).cast("double"))
    )


def _run_status(clean: DataFrame) -> DataFrame:
    return clean.groupBy(*RUN_KEY).agg(
        F.count_if(_is_fail()).alias("fails"),
        F.min(F.when(_is_fail(), F.col("rule_id"))).alias("failed_rule_id"),
        F.max("batchdate").alias("last_written"),
    )


def _board(runs: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("fails", "failed_rule_id", "last_written"), F.col("job_runid"))
    return runs.groupBy("subjob_id", "batch_rundate").agg(
        F.max("job_runid").alias("last_runid"),
        F.count(F.lit(1)).alias("runs"),
        latest.alias("last"),
    ).select(
        "subjob_id",
        "batch_rundate",
        "last_runid",
        "runs",
        F.when(F.col("last.fails") > 0, F.lit(codes.FAIL)).otherwise(F.lit(codes.PASS)).alias("last_result"),
        F.col("last.failed_rule_id").alias("failed_rule_id"),
        F.col("last.last_written").alias("last_written"),
    )


def job_status_board(clean: DataFrame) -> DataFrame:
    """One status row per feed and batch date: latest run, run count and its outcome."""
    return _board(_run_status(clean))


def merge_status(board: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert the status of new runs into an existing board by (subjob_id, batch_rundate).

    ``new_rows`` are clean audit rows of runs not yet on the board (later runs);
    the result equals recomputing the board from all rows.
    """
    fresh = job_status_board(new_rows)
    both = board.unionByName(fresh)
    latest = F.max_by(F.struct("last_result", "failed_rule_id", "last_written"), F.col("last_runid"))
    return both.groupBy("subjob_id", "batch_rundate").agg(
        F.max("last_runid").alias("last_runid"),
        F.sum("runs").cast("bigint").alias("runs"),
        latest.alias("last"),
    ).select(
        "subjob_id",
        "batch_rundate",
        "last_runid",
        "runs",
        F.col("last.last_result").alias("last_result"),
        F.col("last.failed_rule_id").alias("failed_rule_id"),
        F.col("last.last_written").alias("last_written"),
    )


def audit_partition_catalog(history: DataFrame) -> DataFrame:
    """Per stored batchdate partition: rows, leaked header rows, feeds and batch date range."""
    header = F.col("rule_id") == F.lit("rule_id")
    data = F.coalesce(~header, F.lit(True))
    return history.groupBy("batchdate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(header, F.lit(False))).alias("header_rows"),
        F.count_distinct(F.when(data, F.col("subjob_id"))).alias("feeds"),
        F.min(F.when(data, F.col("batch_rundate"))).alias("min_batch_rundate"),
        F.max(F.when(data, F.col("batch_rundate"))).alias("max_batch_rundate"),
    )
