"""Deriving each feed's table schema from the values that were delivered.

A column's type is the first of ``TYPES`` that every non-empty value fits.  What is kept per
feed and column is a count of values and, for each type, a count of those that fit it.  Such
counts add up, so partial results of any split of the records can be merged, one misfit
among billions of values is never missed, and no record is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.functions.csvtext import clean_line, split_fields
from feedgate.operators.joins import join_to_listing
from feedgate.operators.records import FILE_KEY, data_files, file_lines, first_lines, records
from feedgate.session import written

#: In the order they are tried; every text is a string.
TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "string": T.StringType(),
}
#: Marks the catalog tables that were registered here and may be registered anew.
REGISTERED = "feedgate.registered"


def fits(value: Column, kind: str) -> Column:
    """Whether a text is a value of ``kind`` as written, without trimming; dates and times must be real."""
    if kind == "bigint":
        return value.rlike(r"^[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull()
    if kind == "double":
        return value.rlike(r"^[+-]?[0-9]+(?:\.[0-9]+)?\z")
    if kind == "date":
        return (F.length(value) == 10) & value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull()
    if kind == "timestamp":
        pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
        return (F.length(value) == 19) & value.rlike(pattern) & value.try_cast("timestamp_ntz").isNotNull()
    return F.lit(True)


def column_counts(rows: DataFrame) -> DataFrame:
    """Per feed and position (from 1): non-empty values, and how many of them fit each type.

    ``rows``: subjob_id, fields.  Counts of parts of the records add up to those of all.
    Position 0 stands for the record itself, so its ``filled`` is the number of records.
    """
    with_record = F.concat(F.array(F.lit("-")), "fields")
    values = rows.select("subjob_id", F.posexplode(with_record).alias("position", "value")).where(F.length("value") > 0)
    return values.groupBy("subjob_id", "position").agg(
        F.count(F.lit(1)).alias("filled"), *(F.count_if(fits(F.col("value"), kind)).alias(kind) for kind in TYPES)
    )


def feed_columns(feeds: DataFrame) -> DataFrame:
    """One row per feed and name of its headers: subjob_id, position (from 1), column_name."""
    return feeds.select("subjob_id", F.posexplode(F.split("headers", "[|]")).alias("at", "column_name")).select(
        "subjob_id", (F.col("at") + 1).alias("position"), "column_name"
    )


def chosen_type(share: float = 1.0) -> Column:
    """The first type that at least ``share`` of a :func:`column_counts` row's values fit."""
    fitting = [F.when(F.col(kind) >= F.col("filled") * share, F.lit(kind)) for kind in TYPES]
    return F.when(F.coalesce("filled", F.lit(0)) == 0, F.lit("string")).otherwise(F.coalesce(*fitting))


def crawl_feed_schemas(feeds: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Every feed's columns with the type that all its records fit.

    Only files with the feed's exact header are crawled; header lines repeated among their
    records are passed over.  Columns: subjob_id, position, column_name, data_type, filled
    and empty (records with and without a value there).
    """
    files = data_files(feeds, objects)
    header = split_fields(clean_line(F.col("raw_line"), F.lit(1)))
    good = (
        first_lines(files, lines)
        .join(feeds.select("subjob_id", "headers"), "subjob_id")
        .where(F.col("header") == F.col("headers"))
        .select(*FILE_KEY, header.alias("names"))
    )
    good = written(good, "good-files")
    text = file_lines(files.join(good.select(*FILE_KEY), FILE_KEY, "left_semi"), lines)
    rows = join_to_listing(records(text), good, FILE_KEY).where(F.col("fields") != F.col("names"))
    counts = written(column_counts(rows), "column-counts")
    # Feeds whose good files hold no record have columns all the same.
    per_feed = good.select("subjob_id").distinct().join(
        counts.where("position = 0").select("subjob_id", F.col("filled").alias("records")), "subjob_id", "left"
    )
    filled = F.coalesce("filled", F.lit(0)).cast("bigint")
    return (
        feed_columns(feeds)
        .join(per_feed, "subjob_id")
        .join(counts, ["subjob_id", "position"], "left")
        .select(
            "subjob_id",
            "position",
            "column_name",
            chosen_type().alias("data_type"),
            filled.alias("filled"),
            (F.coalesce("records", F.lit(0)) - filled).cast("bigint").alias("empty"),
        )
    )


def table_schema(columns: list[tuple[str, str]]) -> T.StructType:
    """A table schema of (name, type) pairs; empty and repeated names, which no table takes, get their position."""
    schema, taken = T.StructType(), set()
    for position, (name, kind) in enumerate(columns, 1):
        name = name if name.strip() and name.lower() not in taken else f"{name.strip()}_{position}"
        taken.add(name.lower())
        schema.add(name, TYPES[kind])
    return schema


def register_schemas(spark: SparkSession, schemas: DataFrame, location: str, database: str = "default") -> None:
    """Registers each feed's schema as the catalog table ``feed_<id>`` of ``database``, stored below ``location``.

    A table registered earlier gets the new schema; any other table of that name raises an
    error.  The tables are external, so replacing one leaves its files alone.  Only schemas
    pass through Spark's driver, a row per feed.
    """
    per_feed = schemas.groupBy("subjob_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name", "data_type"))).alias("columns")
    )
    for row in per_feed.toLocalIterator():
        table = f"{database}.feed_{row['subjob_id']}"
        if spark.catalog.tableExists(table):
            known = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
            if known.get(REGISTERED) != "true":
                raise ValueError(f"{table} exists and was not registered by a crawl")
            spark.sql(f"DROP TABLE {table}")
        schema = table_schema([(c["column_name"], c["data_type"]) for c in row["columns"]])
        spark.catalog.createTable(table, f"{location}/feed_{row['subjob_id']}", "parquet", schema, **{"compression": "zstd"})
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{REGISTERED}' = 'true')")
