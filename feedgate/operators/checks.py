"""The five validation rules, each evaluated for every feed at once.

Every rule returns *findings*: ``subjob_id, file_name, passed, reason`` plus,
for the count rule, ``source_cnt`` (declared) and ``target_cnt`` (counted).
``file_name`` is null for a finding about the whole feed.  Rules read only the
listing and the text they need: name rules never touch file content, content
rules scan each data file's lines once for headers and once for records.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate import codes
from feedgate.functions.dates import is_valid_date
from feedgate.operators.inventory import classified_objects, file_inventory
from feedgate.operators.manifest import last_triggers, manifest_parse
from feedgate.operators.names import checked_candidates, name_reason
from feedgate.operators.records import FILE_KEY, data_files, file_headers, file_row_counts


def _null_text() -> Column:
    return F.lit(None).cast("string")


def _feed_row(feed_ids: DataFrame, reason: str, passed: bool = False) -> DataFrame:
    return feed_ids.select(
        "subjob_id", _null_text().alias("file_name"), F.lit(passed).alias("passed"), F.lit(reason).alias("reason")
    )


def empty_folders(feeds: DataFrame, objects: DataFrame) -> DataFrame:
    """Feeds whose folder is missing or holds no object."""
    return file_inventory(feeds, objects).where(F.col("listing_error").isNotNull()).select("subjob_id")


def check_trigger_file(feeds: DataFrame, objects: DataFrame, as_of: _dt.date = codes.DEFAULT_AS_OF) -> DataFrame:
    """One finding per feed: is the first trigger (by name) present and well named?

    ``NO_FOLDER`` when the folder is missing or empty, ``NO_TRIGGER`` when it
    holds no trigger, else the name check of the first trigger in binary order.
    """
    listed = classified_objects(feeds, objects)
    cfg = feeds.select("subjob_id", "trigger_prefix", "trigger_extension", "date_format")
    reason = name_reason(
        F.col("trigger_name"), F.col("trigger_prefix"), F.col("date_format"), F.col("trigger_extension"), F.lit(as_of)
    )
    return _check_trigger(cfg, listed, reason)


def _check_trigger(cfg: DataFrame, listed: DataFrame, reason: Column) -> DataFrame:
    per_feed = listed.groupBy("subjob_id").agg(
        F.min(F.when(F.col("is_trigger"), F.col("file_name"))).alias("trigger_name"),
        F.count(F.lit(1)).alias("objects"),
    )
    decided = (
        F.when(F.col("objects").isNull(), F.lit(codes.NO_FOLDER))
        .when(F.col("trigger_name").isNull(), F.lit(codes.NO_TRIGGER))
        .otherwise(reason)
    )
    return (
        cfg.join(per_feed, "subjob_id", "left")
        .select("subjob_id", F.col("trigger_name").alias("file_name"), decided.alias("reason"))
        .select("subjob_id", "file_name", (F.col("reason") == codes.NAME_OK).alias("passed"), "reason")
    )


def data_file_findings(feeds: DataFrame, objects: DataFrame, as_of: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Rule check_data_file as ``(file_rows, feed_rows)``.

    ``file_rows`` holds one failure per badly named candidate (with its
    object_key); ``feed_rows`` one verdict per feed.
    """
    checked = checked_candidates(feeds, objects, as_of)
    bad = checked.where(~F.col("passed")).select("subjob_id", "file_name", "object_key", "passed", "reason")
    per_feed = checked.groupBy("subjob_id").agg(F.max(F.col("passed").cast("int")).alias("any_ok"))
    missing = empty_folders(feeds, objects)
    verdict = (
        feeds.select("subjob_id")
        .join(missing, "subjob_id", "left_anti")
        .join(per_feed, "subjob_id", "left")
        .select(
            "subjob_id",
            _null_text().alias("file_name"),
            F.coalesce(F.col("any_ok") == 1, F.lit(False)).alias("passed"),
        )
        .withColumn(
            "reason", F.when(F.col("passed"), F.lit(codes.DATA_FILES_OK)).otherwise(F.lit(codes.NO_VALID_DATA))
        )
    )
    return bad, verdict.unionByName(_feed_row(missing, codes.NO_FOLDER))


def check_data_files(feeds: DataFrame, objects: DataFrame, as_of: _dt.date = codes.DEFAULT_AS_OF) -> DataFrame:
    """One failure per badly named candidate file, then one verdict per feed."""
    bad, verdict = data_file_findings(feeds, objects, as_of)
    return bad.drop("object_key").unionByName(verdict)


def _no_data_feeds(feeds: DataFrame, files: DataFrame) -> DataFrame:
    return feeds.select("subjob_id").join(files.select("subjob_id"), "subjob_id", "left_anti")


def check_headers(feeds: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Per data file: its header (line 1 as CSV, names joined by ``|``) and whether it is exact."""
    files = data_files(feeds, objects)
    expected = feeds.select("subjob_id", "headers")
    per_file = (
        file_headers(feeds, objects, lines)
        .join(expected, "subjob_id")
        .select(*FILE_KEY, "header", F.coalesce(F.col("header") == F.col("headers"), F.lit(False)).alias("ok"))
    )
    none = _no_data_feeds(feeds, files).select(
        "subjob_id", _null_text().alias("file_name"), _null_text().alias("header"), F.lit(False).alias("ok")
    )
    return per_file.unionByName(none)


def header_findings(feeds: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Rule check_header: per data file BAD_HEADER, else NO_ROWS, else HEADER_OK."""
    files = data_files(feeds, objects)
    headers = check_headers(feeds, objects, lines).where(F.col("file_name").isNotNull())
    counts = file_row_counts(feeds, objects, lines)
    reason = (
        F.when(~F.col("ok"), F.lit(codes.BAD_HEADER))
        .when(F.col("row_cnt") == 0, F.lit(codes.NO_ROWS))
        .otherwise(F.lit(codes.HEADER_OK))
    )
    per_file = headers.join(counts, FILE_KEY).select(
        *FILE_KEY,
        (reason == codes.HEADER_OK).alias("passed"),
        reason.alias("reason"),
        F.col("row_cnt").alias("target_cnt"),
    )
    none = _feed_row(_no_data_feeds(feeds, files), codes.NO_DATA_FILES).withColumn(
        "target_cnt", F.lit(None).cast("bigint")
    )
    return per_file.unionByName(none)


def check_non_empty(feeds: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Rule check_header's findings: bad header first, then at least one record."""
    return header_findings(feeds, objects, lines)


def reconcile_counts(feeds: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Rule check_file_size: each data file's record count against its manifest."""
    files = data_files(feeds, objects)
    counts = file_row_counts(feeds, objects, lines)
    manifest = manifest_parse(feeds, objects, lines).select(
        *FILE_KEY, F.lit(True).alias("listed"), "declared_cnt"
    )
    triggers = last_triggers(feeds, objects).select("subjob_id")
    with_data = files.select("subjob_id").distinct()
    reason = (
        F.when(F.col("listed").isNull(), F.lit(codes.NOT_IN_MANIFEST))
        .when(F.col("declared_cnt").isNull(), F.lit(codes.BAD_MANIFEST_COUNT))
        .when(F.col("declared_cnt") == F.col("row_cnt"), F.lit(codes.COUNT_OK))
        .otherwise(F.lit(codes.COUNT_MISMATCH))
    )
    per_file = (
        counts.join(triggers, "subjob_id", "left_semi")
        .join(manifest, FILE_KEY, "left")
        .select(
            *FILE_KEY,
            (reason == codes.COUNT_OK).alias("passed"),
            reason.alias("reason"),
            F.col("declared_cnt").alias("source_cnt"),
            F.col("row_cnt").alias("target_cnt"),
        )
    )
    no_manifest = with_data.join(triggers, "subjob_id", "left_anti")
    feed_rows = _feed_row(_no_data_feeds(feeds, files), codes.NO_DATA_FILES).unionByName(
        _feed_row(no_manifest, codes.NO_MANIFEST)
    ).withColumn("source_cnt", F.lit(None).cast("bigint")).withColumn("target_cnt", F.lit(None).cast("bigint"))
    return per_file.unionByName(feed_rows)


def run_dates(feeds: DataFrame, as_of: _dt.date) -> Column:
    """A feed's run date: its batch date, or ``as_of`` when it has none."""
    return F.coalesce(F.col("batch_rundate"), F.lit(as_of))


def invoice_month_findings(
    feeds: DataFrame, as_of: _dt.date = codes.DEFAULT_AS_OF, calendar: bool = False
) -> DataFrame:
    """Rule check_invoice_month: run month minus invoice month must equal the offset.

    By default month numbers are compared and years ignored; with ``calendar``
    the gap counts elapsed calendar months.
    """
    run_date = run_dates(feeds, as_of)
    invoice = F.try_to_timestamp(F.col("invoice_month"), F.col("invoice_month_format"))
    valid = is_valid_date(F.col("invoice_month"), F.col("invoice_month_format"))
    gap = F.month(run_date) - F.month(invoice)
    if calendar:
        gap = gap + 12 * (F.year(run_date) - F.year(invoice))
    reason = (
        F.when(~F.col("valid"), F.lit(codes.BAD_INVOICE_DATE))
        .when(F.col("month_gap") == F.col("invoice_month_diff"), F.lit(codes.MONTH_OK))
        .otherwise(F.lit(codes.MONTH_OUT_OF_RANGE))
    )
    return (
        feeds.select(
            "subjob_id", "invoice_month_diff", valid.alias("valid"), F.when(valid, gap).cast("int").alias("month_gap")
        )
        .withColumn("reason", reason)
        .select("subjob_id", "month_gap", (F.col("reason") == codes.MONTH_OK).alias("passed"), "reason")
    )


def check_invoice_month(feeds: DataFrame, as_of: _dt.date = codes.DEFAULT_AS_OF) -> DataFrame:
    """Invoice month rule comparing month numbers only (December against January is -11)."""
    return invoice_month_findings(feeds, as_of, calendar=False)


def check_invoice_month_calendar(feeds: DataFrame, as_of: _dt.date = codes.DEFAULT_AS_OF) -> DataFrame:
    """Invoice month rule counting elapsed calendar months across year boundaries."""
    return invoice_month_findings(feeds, as_of, calendar=True)
