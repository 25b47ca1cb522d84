"""Reading the landing zone, its configuration and the audit history.

The validation jobs work on five relations:

* ``feed_config``: one row per configured feed (folder, name patterns, headers,
  invoice month, batch date);
* ``validation_rules``: ordered rules per feed;
* ``landing_objects``: the listing of the landing bucket, one row per object key;
* ``object_lines``: the text of every non-empty object, one row per physical line;
* ``audit_results``: audit rows of earlier runs, all columns text.

They are read with Spark's native Parquet scan, so column pruning and filter
pushdown reach the files.  :class:`Landing` bundles them so that every job takes
the same inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEEDS = "feed_config"
RULES = "validation_rules"
OBJECTS = "landing_objects"
LINES = "object_lines"
HISTORY = "audit_results"
CURATED = "curated_records"

# The audit history as written: ten text columns.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType(), True)
        for name in (
            "rule_id",
            "subjob_id",
            "batch_rundate",
            "job_runid",
            "validation_rule",
            "validation_result",
            "source_cnt",
            "target_cnt",
            "comments",
            "batchdate",
        )
    ]
)

# Records stored by ingestion; ``fields`` in the order of the feed's headers.
CURATED_SCHEMA = "subjob_id bigint, file_name string, record_no bigint, fields array<string>"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A Parquet table of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def register_tables(spark: SparkSession, base: str, names: tuple[str, ...]) -> None:
    """Expose tables of ``base`` as temporary views under their own names."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)


@dataclass(frozen=True)
class Landing:
    """The inputs of a validation run."""

    feeds: DataFrame
    rules: DataFrame
    objects: DataFrame
    lines: DataFrame
    history: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, base: str) -> "Landing":
        """Read the five relations from Parquet tables in ``base``.

        A missing audit history reads as empty: the first run of a feed has none.
        """
        from feedgate.sources.catalog import optional_parquet

        return cls(
            feeds=read_table(spark, base, FEEDS),
            rules=read_table(spark, base, RULES),
            objects=read_table(spark, base, OBJECTS),
            lines=read_table(spark, base, LINES),
            history=optional_parquet(spark, table_path(base, HISTORY), HISTORY_SCHEMA),
        )

    def with_history(self, history: DataFrame) -> "Landing":
        return Landing(self.feeds, self.rules, self.objects, self.lines, history)


def read_stream(spark: SparkSession, base: str, name: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Table ``name`` of ``base`` as a stream of its Parquet files.

    Spark's file stream source watches a folder; a table stored as a single
    file is watched through a glob that matches exactly that file, so files
    added to a folder table arrive as new micro-batches.  A micro-batch takes
    files up to a size, not a number: each one has a fixed cost, which a table
    of many small files would otherwise pay for every file.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    watched = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(watched)
