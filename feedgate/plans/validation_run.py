"""Validation runs with side effects: audit append, quarantine moves and alerts.

A run validates feeds and writes, in this order, its audit rows (appended to
the audit history, partitioned by ``batchdate``), its quarantine moves and its
alerts.  Every effect is first planned: the run's findings are computed once
and written, with the rows, moves and alerts derived from them, to a fresh
folder under the shared work folder (``spark.checkpoint.dir``).  That write is
the point of no return -- if any data file cannot be read the job fails there,
before any effect.  The effects then read the plan, so a run stopped half-way
is finished by :func:`resume_validation_run` without repeating anything.

Outputs are kept in a :class:`RunTargets` folder: ``audit`` (CSV with a real
header line, partitioned by ``batchdate``), ``moves`` and ``alerts`` (Parquet
logs) and ``plans``.  The audit history a run continues is the given
``audit_results`` plus everything appended to ``audit``.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate import codes
from feedgate.operators import rules, runs
from feedgate.session import fresh_dir, lasting_dir, written
from feedgate.sources.catalog import catalog_scan
from feedgate.sources.commits import CommitLog
from feedgate.sources.tables import Landing


@dataclass(frozen=True)
class RunTargets:
    """Where a run's effects go: audit table, move and alert logs, run plans."""

    spark: SparkSession
    root: str
    landing_root: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, landing_root: str | None = None) -> "RunTargets":
        """A new, empty target folder under the shared work folder."""
        return cls(spark, fresh_dir(spark, "validation"), landing_root)

    @classmethod
    def lasting(cls, spark: SparkSession, job: str, base: str) -> "RunTargets":
        """The target folder that all runs of ``job`` over the tables of ``base`` share."""
        return cls(spark, lasting_dir(spark, job, base))

    @property
    def audit(self) -> runs.AuditStore:
        return runs.AuditStore(self.spark, f"{self.root}/audit")

    @property
    def moves_log(self) -> str:
        return f"{self.root}/moves"

    @property
    def alerts_log(self) -> str:
        return f"{self.root}/alerts"

    @property
    def claims(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/claims")

    @property
    def plans(self) -> str:
        return f"{self.root}/plans"


def _history(landing: Landing, targets: RunTargets) -> DataFrame:
    """Earlier audit rows: the given history and this target's own appends."""
    return landing.history.unionByName(targets.audit.history())


def plan_run(
    landing: Landing,
    targets: RunTargets,
    as_of: _dt.date = codes.DEFAULT_AS_OF,
    subjob_ids: list[int] | None = None,
    policy: str = rules.ANY,
) -> runs.RunPlan:
    """Compute a run once and write its plan: audit rows, moves and alerts.

    ``subjob_ids`` restricts the run to some feeds; each feed's rows are the
    same as when it is validated with all others, because every check is per
    feed.
    """
    spark = targets.spark
    feeds = landing.feeds
    if subjob_ids is not None:
        feeds = feeds.where(F.col("subjob_id").isin(*subjob_ids))
    run_ids = runs.claim_run_ids(feeds, _history(landing, targets), targets.claims, as_of)
    findings = rules.validate_feeds(feeds, landing.rules, landing.objects, landing.lines, as_of, policy)
    # Findings are written once; rows, moves and alerts are derived from the copy.
    kept = written(findings, "findings")
    return runs.RunPlan.write(
        spark,
        targets.plans,
        runs.audit_rows(kept, run_ids),
        runs.quarantine_moves(feeds, kept),
        runs.failure_alerts(feeds, kept, run_ids),
    )


def run_validation_batch(
    landing: Landing,
    targets: RunTargets,
    as_of: _dt.date = codes.DEFAULT_AS_OF,
    subjob_ids: list[int] | None = None,
) -> DataFrame:
    """Validate every configured feed (or ``subjob_ids``) and apply the run's effects.

    Returns the audit rows of the run, read back from its plan.
    """
    plan = plan_run(landing, targets, as_of, subjob_ids)
    runs.execute_plan(plan, targets.audit, targets.moves_log, targets.alerts_log, targets.landing_root)
    return plan.audit_rows()


def validate_feed_run(
    landing: Landing,
    targets: RunTargets,
    subjob_id: int,
    as_of: _dt.date = codes.DEFAULT_AS_OF,
) -> DataFrame:
    """One feed's run end to end: rules in order, audit rows, quarantine and alerts."""
    return run_validation_batch(landing, targets, as_of, [subjob_id])


def catalog_validation_runs(
    spark: SparkSession,
    feeds: str,
    rules: str,
    history: str,
    objects: DataFrame,
    lines: DataFrame,
    targets: RunTargets,
    rounds: int = 2,
    as_of: _dt.date = codes.DEFAULT_AS_OF,
) -> DataFrame:
    """Successive runs over feeds, rules and history that are named catalog tables (``database.table``).

    Each round appends its audit rows to the history table, then moves rejected files, and
    leaves both to the next.  Returns one row per round and feed with findings, read back
    from the history table: run date and id, findings, fails, and the rule it stopped at.
    """
    store = runs.CatalogHistory(spark, history)
    made = []
    for number in range(1, rounds + 1):
        landing = Landing(catalog_scan(spark, feeds), catalog_scan(spark, rules), objects, lines, store.history())
        plan = plan_run(landing, targets, as_of)
        runs.execute_plan(plan, store, targets.moves_log, targets.alerts_log, targets.landing_root)
        keys = plan.audit_rows().select("subjob_id", "batch_rundate", "job_runid").distinct()
        made.append(keys.withColumn("round", F.lit(number)))
        left = runs.surviving_files(landing.feeds, objects, plan.moves()).select("object_key")
        objects = written(objects.join(left, "object_key", "left_semi"), "surviving-objects")
    run = ["round", "subjob_id", "batch_rundate", "job_runid"]
    per_rule = (
        store.rows()
        .join(reduce(DataFrame.unionByName, made), run[1:])
        .groupBy(*run, "rule_id")
        .agg(F.count(F.lit(1)).alias("findings"), F.count_if(F.col("validation_result") == codes.FAIL).alias("fails"))
    )
    # A rule fails when none of its findings passed; a run stops there.
    stopped = F.when(F.col("findings") == F.col("fails"), F.col("rule_id"))
    return per_rule.groupBy(*run).agg(
        F.sum("findings").alias("findings"), F.sum("fails").alias("fails"), F.min(stopped).alias("stop_rule_id")
    )


def resume_validation_run(plan: runs.RunPlan, targets: RunTargets) -> DataFrame:
    """Finish a stopped run from its plan and report each feed of it.

    Feeds whose audit rows were all appended keep them; the missing rows of the
    others are appended under the same run id.  Moves already made and alerts
    already raised are skipped.  Returns one row per feed: run date, run id,
    audit rows and moves of the completed run, and whether it was resumed.
    """
    resumed = written(runs.incomplete_feeds(plan, targets.audit), "resumed")
    runs.execute_plan(plan, targets.audit, targets.moves_log, targets.alerts_log, targets.landing_root)
    return runs.run_summary(plan, resumed)
