"""The findings of all five rules for every feed, from one listing and two readings of the text.

The single checks of :mod:`feedgate.operators.checks` each read what they need.  A validation
needs them all, so here every object is listed, labelled and checked by name once; one reading
of the text takes the header line of each data file and the last trigger of each feed, a second
counts records.  Both leave a small table with a row per file, and all findings are made of
those.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate import codes
from feedgate.operators.checks import invoice_month_findings
from feedgate.operators.inventory import classified_objects
from feedgate.operators.joins import join_to_listing
from feedgate.operators.manifest import manifest_entries
from feedgate.operators.names import name_reason
from feedgate.operators.records import FILE_KEY, block_counts, file_lines, first_lines, record_blocks
from feedgate.session import written

#: What a check says: its rule, the file concerned, the reason, and declared and counted records.
FINDING = "validation_rule string, file_name string, reason string, source_cnt bigint, target_cnt bigint"
PASSING = (codes.NAME_OK, codes.DATA_FILES_OK, codes.HEADER_OK, codes.COUNT_OK, codes.MONTH_OK)


def _finding(rule: str, reason: Column, file_name: Column | None = None, source: Column | None = None, target: Column | None = None) -> Column:
    none = F.lit(None)
    values = (F.lit(rule), none if file_name is None else file_name, reason, none if source is None else source, none if target is None else target)
    names = [field.split() for field in FINDING.split(", ")]
    return F.struct(*(value.cast(kind).alias(name) for value, (name, kind) in zip(values, names)))


def _each(rows: DataFrame, rejected: Column, *findings: Column) -> DataFrame:
    """The findings of each row that are not null."""
    said = F.explode(F.filter(F.array(*findings), lambda f: f.isNotNull()))
    return rows.select("subjob_id", rejected.alias("rejected"), said.alias("f")).select("subjob_id", "rejected", "f.*")


def listed_files(feeds: DataFrame, objects: DataFrame, as_of: _dt.date) -> DataFrame:
    """Every object of the feeds' folders, written once: its labels and, for candidates, its name check."""
    cfg = feeds.select("subjob_id", "source_prefix", "source_extension", "date_format")
    reason = name_reason(F.col("file_name"), F.col("source_prefix"), F.col("date_format"), F.col("source_extension"), F.lit(as_of))
    return written(
        classified_objects(feeds, objects)
        .join(cfg, "subjob_id")
        .select(*FILE_KEY, "object_key", "is_trigger", "is_data", F.when(~F.col("is_trigger"), reason).alias("name_reason")),
        "listed-files",
    )


def check_findings(feeds: DataFrame, objects: DataFrame, lines: DataFrame, as_of: _dt.date, blocks: DataFrame | None = None) -> DataFrame:
    """Findings of the five rules, before rule order is applied.

    ``blocks``: the ``record_blocks`` of all data files, if they are known; the text is then
    not read again to count records.

    Columns: subjob_id, validation_rule, file_name, passed, reason, source_cnt, target_cnt
    and ``rejected``: the finding is about a file that fails the data file name check.
    """
    files = listed_files(feeds, objects, as_of)
    triggers = (
        files.where("is_trigger")
        .groupBy("subjob_id")
        .agg(F.max(F.struct("file_name", "object_key")).alias("t"))
        .select("subjob_id", F.col("t.file_name").alias("trigger_name"), F.col("t.object_key").alias("object_key"))
    )
    data = files.where("is_data").select(*FILE_KEY, "object_key")
    wanted = data.select("object_key", F.lit(False).alias("whole")).union(triggers.select("object_key", F.lit(True)))
    # Feeds may share a folder; each line is needed once.
    heads = written(
        join_to_listing(lines.select("object_key", "line_no", "line"), wanted.groupBy("object_key").agg(F.max("whole").alias("whole")), "object_key")
        .where("whole OR line_no = 1")
        .drop("whole"),
        "file-heads",
    )
    blocks = record_blocks(file_lines(data, lines)) if blocks is None else blocks
    counts = written(block_counts(blocks), "record-counts")

    per_file = (
        files.join(first_lines(data, heads).select(*FILE_KEY, "header"), FILE_KEY, "left")
        .join(counts, FILE_KEY, "left")
        .join(manifest_entries(triggers, heads).withColumn("declared", F.lit(True)).drop("trigger_name"), FILE_KEY, "left")
        .join(triggers.select("subjob_id", F.lit(True).alias("has_trigger")), "subjob_id", "left")
        .join(feeds.select("subjob_id", "headers"), "subjob_id")
        .withColumn("row_cnt", F.coalesce("row_cnt", F.lit(0)))
    )
    header = (
        F.when(~F.coalesce(F.col("header") == F.col("headers"), F.lit(False)), codes.BAD_HEADER)
        .when(F.col("row_cnt") == 0, codes.NO_ROWS)
        .otherwise(codes.HEADER_OK)
    )
    count = (
        F.when(F.col("declared").isNull(), codes.NOT_IN_MANIFEST)
        .when(F.col("declared_cnt").isNull(), codes.BAD_MANIFEST_COUNT)
        .when(F.col("declared_cnt") == F.col("row_cnt"), codes.COUNT_OK)
        .otherwise(codes.COUNT_MISMATCH)
    )
    name, bad_name = F.col("file_name"), F.coalesce(F.col("name_reason") != codes.NAME_OK, F.lit(False))
    of_files = _each(
        per_file,
        bad_name,
        F.when(bad_name, _finding(codes.RULE_DATA, F.col("name_reason"), name)),
        F.when(F.col("is_data"), _finding(codes.RULE_HEADER, header, name, target=F.col("row_cnt"))),
        F.when(F.col("is_data") & F.col("has_trigger"), _finding(codes.RULE_COUNT, count, name, F.col("declared_cnt"), F.col("row_cnt"))),
    )

    per_feed = feeds.join(
        files.groupBy("subjob_id").agg(
            F.count(F.lit(1)).alias("objects"),
            F.min(F.when(F.col("is_trigger"), F.col("file_name"))).alias("first_trigger"),
            F.count_if(F.col("name_reason") == codes.NAME_OK).alias("well_named"),
            F.count_if("is_data").alias("data_files"),
        ),
        "subjob_id",
        "left",
    )
    first, empty = F.col("first_trigger"), F.col("objects").isNull()
    trigger = (
        F.when(empty, codes.NO_FOLDER)
        .when(first.isNull(), codes.NO_TRIGGER)
        .otherwise(name_reason(first, F.col("trigger_prefix"), F.col("date_format"), F.col("trigger_extension"), F.lit(as_of)))
    )
    data_rule = F.when(empty, codes.NO_FOLDER).when(F.col("well_named") > 0, codes.DATA_FILES_OK).otherwise(codes.NO_VALID_DATA)
    no_data = F.coalesce("data_files", F.lit(0)) == 0
    of_feeds = _each(
        per_feed,
        F.lit(False),
        _finding(codes.RULE_TRIGGER, trigger, first),
        _finding(codes.RULE_DATA, data_rule),
        F.when(no_data, _finding(codes.RULE_HEADER, F.lit(codes.NO_DATA_FILES))),
        F.when(no_data, _finding(codes.RULE_COUNT, F.lit(codes.NO_DATA_FILES))).when(first.isNull(), _finding(codes.RULE_COUNT, F.lit(codes.NO_MANIFEST))),
    )
    of_months = _each(invoice_month_findings(feeds, as_of), F.lit(False), _finding(codes.RULE_MONTH, F.col("reason")))
    return of_files.unionByName(of_feeds).unionByName(of_months).withColumn("passed", F.col("reason").isin(*PASSING))
