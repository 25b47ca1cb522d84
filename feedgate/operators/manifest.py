"""Manifests: the trigger file that closes a delivery lists ``name|count`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.inventory import classified_objects
from feedgate.operators.joins import join_to_listing
from feedgate.operators.records import FILE_KEY, file_lines, record_counts
from feedgate.session import written

# A declared count: optional sign and decimal digits, after trimming white space.
_INTEGER = r"^[+-]?[0-9]+$"


def last_triggers(feeds: DataFrame, objects: DataFrame) -> DataFrame:
    """Each feed's trigger with the greatest name: subjob_id, trigger_name, object_key."""
    return (
        classified_objects(feeds, objects)
        .where("is_trigger")
        .groupBy("subjob_id")
        .agg(F.max(F.struct("file_name", "object_key")).alias("t"))
        .select("subjob_id", F.col("t.file_name").alias("trigger_name"), F.col("t.object_key").alias("object_key"))
    )


def manifest_entries(triggers: DataFrame, lines: DataFrame) -> DataFrame:
    """What trigger files declare: subjob_id, trigger_name, file_name, declared_cnt.

    ``triggers``: subjob_id, trigger_name, object_key.  Lines lose one trailing carriage
    return; blank lines are skipped.  Field 1 (split on ``|``) is the file name, field 2 the
    count; a count that is not a base-10 integer is null.  For a name on several lines of a
    trigger the last line wins.
    """
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    parts = F.split(F.col("text"), "[|]")
    count_text = F.regexp_replace(F.get(parts, 1), r"^\s+|\s+$", "")
    declared = F.when(count_text.rlike(_INTEGER), count_text.try_cast("bigint"))
    keys = triggers.select("subjob_id", "trigger_name", "object_key")
    entries = (
        join_to_listing(lines.select("object_key", "line_no", "line"), keys, "object_key")
        .withColumn("text", text)
        .where(~F.col("text").rlike(r"^\s*\z"))
        .select(
            "subjob_id",
            "trigger_name",
            F.get(parts, 0).alias("file_name"),
            "line_no",
            declared.alias("declared_cnt"),
        )
    )
    return (
        entries.groupBy("subjob_id", "trigger_name", "file_name")
        .agg(F.max(F.struct("line_no", "declared_cnt")).alias("last"))
        .select("subjob_id", "trigger_name", "file_name", F.col("last.declared_cnt").alias("declared_cnt"))
    )


def manifest_parse(feeds: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Declared record counts per file name, read from each feed's last trigger."""
    return manifest_entries(last_triggers(feeds, objects), lines)


def delivery_completeness(feeds: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Per trigger file: whether all that it declares has arrived with the declared records.

    Columns: subjob_id, trigger_name, declared (distinct names), arrived (those in the feed's
    folder), matched (data files with as many records as declared), complete, and ready_at,
    the time at which the last part of a complete delivery was uploaded.  A file that several
    triggers list counts for each; only declared files are counted.
    """
    listed = classified_objects(feeds, objects)
    triggers = listed.where("is_trigger").select(
        "subjob_id", F.col("file_name").alias("trigger_name"), "object_key", F.col("last_modified").alias("triggered")
    )
    entries = written(manifest_entries(triggers, lines), "manifest-entries")
    files = listed.select(*FILE_KEY, "object_key", "is_data", "last_modified").join(entries, FILE_KEY, "left_semi")
    counts = record_counts(file_lines(files.where("is_data"), lines))
    # A data file without body lines has no count of its own.
    found = files.join(counts, FILE_KEY, "left").select(
        *FILE_KEY, "last_modified", F.when(F.col("is_data"), F.coalesce("row_cnt", F.lit(0))).alias("row_cnt")
    )
    per_trigger = (
        entries.join(found, FILE_KEY, "left")
        .groupBy("subjob_id", "trigger_name")
        .agg(
            F.count(F.lit(1)).alias("declared"),
            F.count("last_modified").alias("arrived"),
            F.count_if(F.col("declared_cnt") == F.col("row_cnt")).alias("matched"),
            F.max("last_modified").alias("delivered"),
        )
    )
    numbers = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("declared", "arrived", "matched")]
    complete = (F.col("declared") > 0) & (F.col("declared") == F.col("matched"))
    return (
        triggers.join(per_trigger, ["subjob_id", "trigger_name"], "left")
        .select("subjob_id", "trigger_name", *numbers, "triggered", "delivered")
        .select(
            "subjob_id", "trigger_name", "declared", "arrived", "matched", complete.alias("complete"),
            F.when(complete, F.greatest("triggered", "delivered")).alias("ready_at"),
        )
    )
