"""Checks on curated records after ingestion.

Curated records are the records that ingestion stored, bound to their feed's
column names (a map from column to text).  Per feed and column the check
counts records, values that are missing or empty, and values that differ from
their trimmed form; per feed it also compares the curated record count with
the record counts of the files that were accepted.  Per file it reports
records that are missing, stored more than once, or not in the file.  Records
are aggregated by record number before they are aggregated by file, so a hot
feed's or file's records spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.joins import join_to_listing
from feedgate.operators.records import FILE_KEY


def curated_validation(curated: DataFrame, accepted_counts: DataFrame) -> DataFrame:
    """Per feed and expected column: records, empty values, padded values, and a count check.

    ``curated``: subjob_id, file_name, record_no, fields (map of column to text).
    ``accepted_counts``: subjob_id, file_name, row_cnt of the files handed over.
    Columns: subjob_id, column_name, records, empty_values, padded_values,
    empty_share, files, expected_records, count_ok.
    """
    values = curated.select("subjob_id", F.explode("fields").alias("column_name", "value"))
    per_column = values.groupBy("subjob_id", "column_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull() | (F.col("value") == "")).alias("empty_values"),
        F.count_if(F.col("value") != F.trim("value")).alias("padded_values"),
    )
    per_feed = accepted_counts.groupBy("subjob_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("row_cnt").cast("bigint").alias("expected_records")
    )
    return per_column.join(per_feed, "subjob_id", "left").select(
        "subjob_id",
        "column_name",
        "records",
        "empty_values",
        "padded_values",
        (F.col("empty_values") / F.col("records")).alias("empty_share"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("expected_records", F.lit(0)).cast("bigint").alias("expected_records"),
        (F.col("records") == F.coalesce("expected_records", F.lit(0))).alias("count_ok"),
    )


def curated_files(curated: DataFrame, accepted_counts: DataFrame) -> DataFrame:
    """Per file that was accepted or has curated records: how its records differ from the file's.

    ``curated``: subjob_id, file_name, record_no (from 1).
    ``accepted_counts``: subjob_id, file_name, row_cnt of the accepted files.
    Columns: subjob_id, file_name, accepted, records, expected_records,
    missing_records, repeated_records (copies beyond the first),
    surplus_records (numbers the file does not have), count_ok.  A file that
    was not accepted is expected to have no records.
    """
    numbers = curated.groupBy(*FILE_KEY, "record_no").agg(F.count(F.lit(1)).alias("copies"))
    in_file = F.coalesce(F.col("record_no").between(1, F.col("row_cnt")), F.lit(False))
    stored = (
        join_to_listing(numbers, accepted_counts, FILE_KEY, "left")
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("copies").alias("records"),
            F.count_if(in_file).alias("found"),
            F.sum(F.col("copies") - 1).alias("repeated_records"),
            F.count_if(~in_file).alias("surplus_records"),
        )
    )
    files = accepted_counts.join(stored, FILE_KEY, "full").select(
        *FILE_KEY,
        F.col("row_cnt").isNotNull().alias("accepted"),
        *(
            F.coalesce(c, F.lit(0)).cast("bigint").alias(name)
            for name, c in {
                "records": F.col("records"),
                "expected_records": F.col("row_cnt"),
                "missing_records": F.col("row_cnt") - F.coalesce("found", F.lit(0)),
                "repeated_records": F.col("repeated_records"),
                "surplus_records": F.col("surplus_records"),
            }.items()
        ),
    )
    return files.withColumn("count_ok", F.col("missing_records") + F.col("repeated_records") + F.col("surplus_records") == 0)
