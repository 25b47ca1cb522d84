"""Validation runs: run ids, audit rows, quarantine moves and alerts.

A run validates feeds, stamps every kept finding with the feed's run date and
run id, appends the rows to the audit history and only then acts on them:
rejected files are moved to quarantine and name-rule failures raise alerts.

Side effects are made restartable with a write-ahead *plan*: the run's audit
rows, moves and alerts are first written to a fresh folder under the shared
work folder, and every later step reads that plan rather than recomputing it.
A resumed run therefore repeats exactly the same rows, appends only the audit
rows still missing, and skips moves and alerts already made.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate import codes
from feedgate.operators.inventory import file_inventory
from feedgate.session import fresh_dir, written
from feedgate.sources.catalog import catalog_scan
from feedgate.sources.commits import CommitLog
from feedgate.sources.tables import HISTORY_SCHEMA

AUDIT_COLUMNS = (
    "rule_id",
    "subjob_id",
    "batch_rundate",
    "job_runid",
    "validation_rule",
    "validation_result",
    "source_cnt",
    "target_cnt",
    "comments",
    "file_name",
    "batchdate",
)

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def run_date(as_of: _dt.date):
    """A feed's run date: its batch date, else ``as_of``."""
    return F.coalesce(F.col("batch_rundate"), F.lit(as_of))


def next_run_id(feeds: DataFrame, history: DataFrame, as_of: _dt.date = codes.DEFAULT_AS_OF) -> DataFrame:
    """Per feed: its run date and the next run id for that date.

    History rows whose feed or run id is not an integer (leaked header rows)
    are ignored; ``batch_rundate`` is matched as ``yyyy-MM-dd`` text and the
    partition date plays no part.  The history is reduced to one maximum per
    (feed, date) before the join, so its size never reaches the join.
    """
    last = (
        history.where(F.col("subjob_id").rlike(INTEGER_TEXT) & F.col("job_runid").rlike(INTEGER_TEXT))
        .select(
            F.trim("subjob_id").try_cast("bigint").alias("subjob_id"),
            F.col("batch_rundate").alias("run_text"),
            F.trim("job_runid").try_cast("bigint").alias("job_runid"),
        )
        .groupBy("subjob_id", "run_text")
        .agg(F.max("job_runid").alias("last_runid"))
    )
    runs = feeds.select(
        "subjob_id",
        run_date(as_of).alias("run_date"),
    ).withColumn("run_text", F.date_format("run_date", "yyyy-MM-dd"))
    return runs.join(last, ["subjob_id", "run_text"], "left").select(
        "subjob_id",
        "run_date",
        (F.coalesce(F.col("last_runid"), F.lit(0)) + 1).cast("bigint").alias("next_runid"),
    )


def claim_run_ids(
    feeds: DataFrame, history: DataFrame, claims: CommitLog, as_of: _dt.date = codes.DEFAULT_AS_OF
) -> DataFrame:
    """:func:`next_run_id` for a run that may start together with others: no two ever get the same id.

    Each commit of ``claims`` holds the highest id claimed so far per feed and run date.  A
    caller adds its own ids to the last one and commits; if another was faster, it starts
    again from that one's.  A claim stays taken if its run stops.
    """
    spark, layout = feeds.sparkSession, "subjob_id long, run_date date, job_runid long, new boolean"
    while True:
        number, folder = claims.latest()
        taken = spark.read.schema(layout).parquet(folder) if folder else spark.createDataFrame([], layout)
        as_history = taken.select(
            *(F.col(c).cast("string").alias(n) for c, n in (("subjob_id", "subjob_id"), ("run_date", "batch_rundate"), ("job_runid", "job_runid")))
        )
        known = history.select("subjob_id", "batch_rundate", "job_runid").unionByName(as_history)
        claimed = next_run_id(feeds, known, as_of).withColumnRenamed("next_runid", "job_runid").withColumn("new", F.lit(True))
        others = taken.join(claimed, ["subjob_id", "run_date"], "left_anti").withColumn("new", F.lit(False))
        mine = fresh_dir(spark, "claimed-run-ids")
        claimed.unionByName(others).write.parquet(mine)
        if claims.commit(number + 1, mine):
            return spark.read.schema(layout).parquet(mine).where("new").select(
                "subjob_id", "run_date", F.col("job_runid").alias("next_runid")
            )


def audit_rows(findings: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Findings stamped with run date and run id, in the audit layout."""
    return findings.join(run_ids, "subjob_id").select(
        "rule_id",
        "subjob_id",
        F.col("run_date").alias("batch_rundate"),
        F.col("next_runid").alias("job_runid"),
        "validation_rule",
        F.when(F.col("passed"), F.lit(codes.PASS)).otherwise(F.lit(codes.FAIL)).alias("validation_result"),
        "source_cnt",
        "target_cnt",
        F.col("reason").alias("comments"),
        "file_name",
        F.col("run_date").alias("batchdate"),
    )


def quarantine_moves(feeds: DataFrame, findings: DataFrame) -> DataFrame:
    """Each candidate rejected by a reached ``check_data_file`` rule, routed to quarantine.

    Columns: subjob_id, source_key, dest_key, reason.  A file rejected by two
    such rules of one feed is moved once.
    """
    folders = feeds.select("subjob_id", "source_folder")
    source_key = F.concat_ws("/", F.col("source_folder"), F.col("file_name"))
    return (
        findings.where(
            (F.col("validation_rule") == codes.RULE_DATA) & F.col("file_name").isNotNull() & ~F.col("passed")
        )
        .join(folders, "subjob_id")
        .groupBy("subjob_id", source_key.alias("source_key"))
        .agg(F.min("reason").alias("reason"))
        .select(
            "subjob_id",
            "source_key",
            F.concat_ws("/", F.lit(codes.QUARANTINE_ROOT), F.col("source_key")).alias("dest_key"),
            "reason",
        )
    )


def surviving_files(feeds: DataFrame, objects: DataFrame, moves: DataFrame) -> DataFrame:
    """Objects that stay in their feed's folder once the moves are applied."""
    return (
        file_inventory(feeds, objects)
        .where(F.col("listing_error").isNull())
        .join(moves.select(F.col("source_key").alias("object_key")), "object_key", "left_anti")
        .select("subjob_id", "file_name", "object_key")
    )


def failure_alerts(feeds: DataFrame, findings: DataFrame, run_ids: DataFrame) -> DataFrame:
    """One alert per failed finding of a reached name rule.

    The subject names the job; the body names the failed file, or the feed's
    data file prefix for a feed-level failure, and the reason code.
    """
    cfg = feeds.select("subjob_id", "job_name", "source_prefix")
    what = F.coalesce(F.col("file_name"), F.col("source_prefix"))
    return (
        findings.where(F.col("validation_rule").isin(*codes.NAME_RULES) & ~F.col("passed"))
        .join(cfg, "subjob_id")
        .join(run_ids, "subjob_id")
        .select(
            "subjob_id",
            F.col("run_date").alias("batch_rundate"),
            F.col("next_runid").alias("job_runid"),
            "rule_id",
            "file_name",
            "reason",
            F.format_string("Validation failed: %s", F.col("job_name")).alias("subject"),
            F.format_string(
                "Rule %s of feed %s failed for %s: %s",
                F.col("validation_rule"),
                F.col("subjob_id").cast("string"),
                what,
                F.col("reason"),
            ).alias("body"),
        )
    )


def one_line(text: Column) -> Column:
    """``text`` without line breaks, which would cut a row of a CSV table: they and backslashes are escaped."""
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def as_written(text: Column) -> Column:
    """Undoes :func:`one_line`."""
    # A doubled backslash is one character, so what follows it is no escape.
    parts = F.split(text, r"\\\\")
    breaks = F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(breaks, "\\")


class AuditStore:
    """The audit history written by validation runs: CSV with a header, partitioned by batchdate.

    ``path`` holds the appended rows; ``history`` reads them back in the
    all-text layout of earlier audit tables so that run ids continue.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def append(self, rows: DataFrame) -> None:
        (
            rows.select(*AUDIT_COLUMNS)
            .withColumn("file_name", one_line(F.col("file_name")))
            .repartition("batchdate", "subjob_id")
            .write.mode("append")
            .partitionBy("batchdate")
            .option("header", True)
            # File names may begin or end with white space.
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
            .csv(self.path)
        )

    def exists(self) -> bool:
        return _path_exists(self.spark, self.path)

    def rows(self) -> DataFrame:
        """Appended rows with their types restored, or none when nothing was written."""
        schema = T.StructType(
            [
                T.StructField("rule_id", T.LongType()),
                T.StructField("subjob_id", T.LongType()),
                T.StructField("batch_rundate", T.DateType()),
                T.StructField("job_runid", T.LongType()),
                T.StructField("validation_rule", T.StringType()),
                T.StructField("validation_result", T.StringType()),
                T.StructField("source_cnt", T.LongType()),
                T.StructField("target_cnt", T.LongType()),
                T.StructField("comments", T.StringType()),
                T.StructField("file_name", T.StringType()),
                T.StructField("batchdate", T.DateType()),
            ]
        )
        if not self.exists():
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema).option("header", True).option("escape", '"').csv(self.path)
        return stored.withColumn("file_name", as_written(F.col("file_name")))

    def history(self) -> DataFrame:
        """Appended rows as audit history text (the layout of ``audit_results``)."""
        typed = self.rows()
        return typed.select(
            *[
                F.col(f.name).cast("string").alias(f.name)
                if f.name != "batch_rundate" and f.name != "batchdate"
                else F.date_format(f.name, "yyyy-MM-dd").alias(f.name)
                for f in HISTORY_SCHEMA.fields
            ]
        )


class CatalogHistory:
    """The audit history as a named catalog table of text columns, which runs read and append to.

    A table that does not exist reads as empty and is made by the first append.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def history(self) -> DataFrame:
        return catalog_scan(self.spark, self.name, optional=True, schema=HISTORY_SCHEMA)

    def rows(self) -> DataFrame:
        """The recorded rows with their types restored; the table does not keep file names."""
        kinds = {"rule_id": "bigint", "subjob_id": "bigint", "job_runid": "bigint", "source_cnt": "bigint", "target_cnt": "bigint", "batch_rundate": "date", "batchdate": "date"}
        typed = {name: F.col(name).try_cast(kinds.get(name, "string")) for name in AUDIT_COLUMNS if name != "file_name"}
        typed["file_name"] = F.lit(None).cast("string")
        return self.history().select(*(typed[name].alias(name) for name in AUDIT_COLUMNS))

    def append(self, rows: DataFrame) -> None:
        """Adds the rows of runs that the table does not hold yet."""
        new = _missing(rows, self.rows(), ["subjob_id", "batch_rundate", "job_runid"])
        texts = new.select(*(F.col(f.name).cast("string").alias(f.name) for f in HISTORY_SCHEMA.fields))
        # Written first: a table cannot be appended to while it is read.
        written(texts, "audit-texts").write.mode("append").saveAsTable(self.name)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def move_objects(moves: DataFrame, root: str) -> None:
    """Copy each ``source_key`` to ``dest_key`` under ``root`` and delete the source.

    Runs on the executors, one partition of moves per task.  A move whose source
    is gone and whose destination exists is already done and is skipped, so a
    retried task or a resumed run never fails on it.
    """
    base = root.rstrip("/")

    def apply(rows):
        from pyarrow import fs as pafs

        filesystem, prefix = pafs.FileSystem.from_uri(base)
        for row in rows:
            src = f"{prefix}/{row['source_key']}"
            dst = f"{prefix}/{row['dest_key']}"
            src_info, dst_info = filesystem.get_file_info([src, dst])
            if src_info.type == pafs.FileType.NotFound:
                if dst_info.type == pafs.FileType.File:
                    continue
                raise FileNotFoundError(src)
            filesystem.create_dir(dst.rsplit("/", 1)[0], recursive=True)
            filesystem.copy_file(src, dst)
            filesystem.delete_file(src)

    moves.select("source_key", "dest_key").foreachPartition(apply)


class RunPlan:
    """A run's planned audit rows, moves and alerts, written before any side effect.

    The plan lives in its own folder; ``steps`` records, as rows of a small
    table, which side effects have completed so that a resumed run skips them.
    """

    AUDIT = "audit"
    MOVES = "moves"
    ALERTS = "alerts"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @classmethod
    def write(
        cls, spark: SparkSession, folder: str, rows: DataFrame, moves: DataFrame, alerts: DataFrame
    ) -> "RunPlan":
        plan = cls(spark, f"{folder.rstrip('/')}/run-{uuid.uuid4().hex[:12]}")
        rows.write.parquet(f"{plan.path}/audit_rows")
        moves.write.parquet(f"{plan.path}/moves")
        alerts.write.parquet(f"{plan.path}/alerts")
        return plan

    def audit_rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/audit_rows")

    def moves(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/moves")

    def alerts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/alerts")

    def mark(self, step: str) -> None:
        self.spark.createDataFrame([(step,)], "step string").write.mode("append").parquet(f"{self.path}/steps")

    def done(self, step: str) -> bool:
        if not _path_exists(self.spark, f"{self.path}/steps"):
            return False
        return self.spark.read.parquet(f"{self.path}/steps").where(F.col("step") == step).limit(1).count() > 0


def _missing(planned: DataFrame, written: DataFrame, keys: list[str]) -> DataFrame:
    """Planned rows not yet present in ``written``, compared null-safely on ``keys``."""
    cond = [planned[k].eqNullSafe(written[k]) for k in keys]
    return planned.join(written.select(*keys), cond, "left_anti")


def execute_plan(
    plan: RunPlan,
    store: AuditStore | CatalogHistory,
    moves_log: str,
    alerts_log: str,
    landing_root: str | None = None,
) -> None:
    """Apply a plan's side effects in order: audit append, then moves, then alerts.

    Each step writes only what is missing, so calling this again after a stop
    completes the run without repeating any effect.
    """
    spark = plan.spark
    if not plan.done(RunPlan.AUDIT):
        planned = plan.audit_rows()
        key = ["subjob_id", "batch_rundate", "job_runid"]
        written = store.rows().join(planned.select(*key).distinct(), key, "left_semi")
        store.append(_missing(planned, written, list(AUDIT_COLUMNS)))
        plan.mark(RunPlan.AUDIT)
    if not plan.done(RunPlan.MOVES):
        planned = plan.moves().withColumn("run", F.lit(plan.name))
        done = _read_or_empty(spark, moves_log, planned.schema)
        if landing_root is not None:
            # A file delivered again under its old name is moved again: only this run's moves are done.
            done = done.where(F.col("run") == plan.name)
        todo = _missing(planned, done, ["source_key"])
        if landing_root is not None:
            move_objects(todo, landing_root)
        todo.write.mode("append").parquet(moves_log)
        plan.mark(RunPlan.MOVES)
    if not plan.done(RunPlan.ALERTS):
        append_new(plan.alerts(), alerts_log)
        plan.mark(RunPlan.ALERTS)


def append_new(rows: DataFrame, path: str) -> None:
    """Append the distinct ``rows`` that the Parquet table at ``path`` does not hold yet."""
    rows.subtract(_read_or_empty(rows.sparkSession, path, rows.schema)).write.mode("append").parquet(path)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if _path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def run_summary(plan: RunPlan, resumed: DataFrame | None = None) -> DataFrame:
    """One row per feed of a run: its audit rows and moves, and whether it was resumed."""
    rows = plan.audit_rows().groupBy("subjob_id", "batch_rundate", "job_runid").agg(
        F.count(F.lit(1)).alias("audit_rows")
    )
    moves = plan.moves().groupBy("subjob_id").agg(F.count(F.lit(1)).alias("moves"))
    out = rows.join(moves, "subjob_id", "left").withColumn("moves", F.coalesce("moves", F.lit(0)).cast("bigint"))
    if resumed is None:
        out = out.withColumn("resumed", F.lit(False))
    else:
        out = out.join(resumed.select("subjob_id", F.lit(True).alias("r")), "subjob_id", "left").select(
            *[c for c in out.columns], F.coalesce("r", F.lit(False)).alias("resumed")
        )
    return out.select("subjob_id", "batch_rundate", "job_runid", F.col("audit_rows").cast("bigint"), "moves", "resumed")


def incomplete_feeds(plan: RunPlan, store: AuditStore) -> DataFrame:
    """Feeds of a plan whose audit rows were not all appended."""
    key = ["subjob_id", "batch_rundate", "job_runid"]
    planned = plan.audit_rows()
    written = store.rows().join(planned.select(*key).distinct(), key, "left_semi")
    return _missing(planned, written, list(AUDIT_COLUMNS)).select("subjob_id").distinct()


def backfill_run_ids(
    feeds: DataFrame, history: DataFrame, rounds: int = 3, as_of: _dt.date = codes.DEFAULT_AS_OF
) -> DataFrame:
    """Run ids of ``rounds`` successive reruns of every feed, each continuing the history.

    Round r of a feed gets the next run id plus r - 1: ids are consecutive and
    never reuse a recorded id.  The rounds are generated per row with ``sequence``, not a
    loop of jobs, so the cost is one history aggregation whatever ``rounds`` is.
    """
    return next_run_id(feeds, history, as_of).select(
        "subjob_id",
        F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round"),
        "run_date",
        "next_runid",
    ).select(
        "subjob_id",
        F.col("round").cast("int").alias("round"),
        "run_date",
        (F.col("next_runid") + F.col("round") - 1).cast("bigint").alias("job_runid"),
    )
