"""File name rules: prefix, date and extension of delivered files.

A well-formed name is ``<prefix><any one character><date><extension>``.  The
check runs in that order and the first failure decides, as a ``when`` chain
that Spark evaluates per row inside generated code.  The date slice's width is
the length of the feed's date pattern rendered for the run date, so name
patterns must be fixed-width.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate import codes
from feedgate.functions.dates import is_valid_date, parse_strict, pattern_width
from feedgate.operators.inventory import classified_objects

_REST = 1 << 30


def date_slice(name: Column, prefix: Column, pattern: Column, as_of: Column) -> Column:
    """Characters p+2 .. p+1+w of the name (1-based), p the prefix length, w the date width."""
    return name.substr(F.length(prefix) + 2, pattern_width(pattern, as_of))


def name_reason(
    name: Column, prefix: Column, pattern: Column, extension: Column, as_of: Column
) -> Column:
    """The first failed check of a name, or ``NAME_OK``."""
    start = F.length(prefix) + 2
    width = pattern_width(pattern, as_of)
    date_text = name.substr(start, width)
    rest = name.substr(start + width, F.lit(_REST))
    return (
        F.when(~name.startswith(prefix), F.lit(codes.BAD_PREFIX))
        .when(~is_valid_date(date_text, pattern), F.lit(codes.BAD_DATE))
        .when(F.coalesce(rest, F.lit("")) != extension, F.lit(codes.BAD_EXTENSION))
        .otherwise(F.lit(codes.NAME_OK))
    )


def candidates(feeds: DataFrame, objects: DataFrame) -> DataFrame:
    """Candidate objects (not triggers) joined with their feed's name settings."""
    cfg = feeds.select("subjob_id", "source_prefix", "source_extension", "date_format")
    return (
        classified_objects(feeds, objects)
        .where("is_candidate")
        .join(cfg, "subjob_id")
    )


def validate_dates(feeds: DataFrame, objects: DataFrame, as_of: _dt.date = codes.DEFAULT_AS_OF) -> DataFrame:
    """Per candidate: the date slice of its name and whether it is a real date."""
    day = F.lit(as_of)
    text = date_slice(F.col("file_name"), F.col("source_prefix"), F.col("date_format"), day)
    return (
        candidates(feeds, objects)
        .withColumn("date_text", text)
        .select(
            "subjob_id",
            "file_name",
            "date_text",
            is_valid_date(F.col("date_text"), F.col("date_format")).alias("is_valid"),
        )
    )


def name_findings(named: DataFrame, prefix: str, extension: str, as_of: _dt.date) -> DataFrame:
    """Add reason and passed for the name check with the given setting columns."""
    reason = name_reason(
        F.col("file_name"), F.col(prefix), F.col("date_format"), F.col(extension), F.lit(as_of)
    )
    return named.withColumn("reason", reason).withColumn(
        "passed", F.col("reason") == F.lit(codes.NAME_OK)
    )


def checked_candidates(feeds: DataFrame, objects: DataFrame, as_of: _dt.date) -> DataFrame:
    """Every candidate with its name check, keeping key, size and data-file flag."""
    return name_findings(candidates(feeds, objects), "source_prefix", "source_extension", as_of)


def check_file_names(feeds: DataFrame, objects: DataFrame, as_of: _dt.date = codes.DEFAULT_AS_OF) -> DataFrame:
    """Per candidate: the first failed name check (prefix, date, extension) or ``NAME_OK``."""
    return checked_candidates(feeds, objects, as_of).select(
        "subjob_id", "file_name", "passed", "reason"
    )


def file_name_dates(feeds: DataFrame, objects: DataFrame, as_of: _dt.date = codes.DEFAULT_AS_OF) -> DataFrame:
    """The date or time carried by each well-dated data file name."""
    day = F.lit(as_of)
    text = date_slice(F.col("file_name"), F.col("source_prefix"), F.col("date_format"), day)
    ts = parse_strict(text, F.col("date_format"))
    return (
        candidates(feeds, objects)
        .where("is_data")
        .withColumn("name_ts", ts)
        .where(F.col("name_ts").isNotNull())
        .select("subjob_id", "file_name", "name_ts", F.to_date("name_ts").alias("name_date"))
    )


def _ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without zone, read as UTC."""
    days = F.datediff(F.to_date(ts), F.lit(_dt.date(1970, 1, 1))).cast("bigint")
    secs = F.hour(ts) * 3600 + F.minute(ts) * 60
    return (days * 86400 + secs) * 1_000_000 + (F.second(ts) * 1_000_000).cast("bigint")


def late_uploads(
    feeds: DataFrame,
    objects: DataFrame,
    lag_hours: int = 48,
    as_of: _dt.date = codes.DEFAULT_AS_OF,
) -> DataFrame:
    """Data files uploaded more than ``lag_hours`` after the time their name carries."""
    dated = file_name_dates(feeds, objects, as_of)
    listed = classified_objects(feeds, objects).select("subjob_id", "file_name", "last_modified")
    lag = (F.unix_micros("last_modified") - _ntz_micros(F.col("name_ts"))).cast("bigint")
    return (
        dated.join(listed, ["subjob_id", "file_name"])
        .withColumn("lag_hours_actual", (lag / F.lit(3_600_000_000)).cast("bigint"))
        .where(F.col("lag_hours_actual") > lag_hours)
        .select("subjob_id", "file_name", "name_ts", "last_modified", "lag_hours_actual")
    )
