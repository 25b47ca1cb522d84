"""Listing each feed's landing folder and labelling its objects.

The landing bucket's listing is the ``landing_objects`` table.  A feed's folder
holds the keys ``<source_folder>/<name>`` whose name is non-empty and has no
``/``; the key ``<source_folder>/`` alone is a folder marker.  The folder of a
key is therefore the text before its last ``/`` -- an equi-join key, so one
shuffle (or a broadcast that AQE chooses when the feed table is small) matches
millions of objects to their feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate import codes
from feedgate.session import fresh_dir


def split_key(objects: DataFrame) -> DataFrame:
    """Add ``folder`` and ``file_name``: a key's text before and after its last ``/``.

    Keys without ``/`` get a null folder.
    """
    slash = F.length("object_key") - F.locate("/", F.reverse(F.col("object_key"))) + 1
    has_slash = F.instr("object_key", "/") > 0
    return objects.withColumn(
        "folder", F.when(has_slash, F.col("object_key").substr(F.lit(1), slash - 1))
    ).withColumn(
        "file_name", F.when(has_slash, F.col("object_key").substr(slash + 1, F.lit(1 << 30)))
    )


def folder_objects(feeds: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per (feed, object directly in its folder); markers excluded."""
    listed = (
        split_key(objects.select("object_key", "size_bytes", "last_modified"))
        .where(F.col("folder").isNotNull() & (F.length("file_name") > 0))
    )
    return feeds.select("subjob_id", F.col("source_folder").alias("folder")).join(
        listed, "folder"
    ).select("subjob_id", "object_key", "file_name", "size_bytes", "last_modified")


def file_inventory(feeds: DataFrame, objects: DataFrame) -> DataFrame:
    """Each feed's folder: one row per object, or one ``NO_FOLDER`` row when empty.

    Columns: subjob_id, object_key, file_name, size_bytes, last_modified,
    listing_error.
    """
    found = folder_objects(feeds, objects).withColumn(
        "listing_error", F.lit(None).cast("string")
    )
    empty = (
        feeds.select("subjob_id")
        .join(found.select("subjob_id"), "subjob_id", "left_anti")
        .select(
            "subjob_id",
            F.lit(None).cast("string").alias("object_key"),
            F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("bigint").alias("size_bytes"),
            F.lit(None).cast("timestamp").alias("last_modified"),
            F.lit(codes.NO_FOLDER).alias("listing_error"),
        )
    )
    return found.unionByName(empty)


def label_objects(feeds: DataFrame, listed: DataFrame) -> DataFrame:
    """Add is_trigger, is_candidate and is_data to (subjob_id, file_name) rows."""
    cfg = feeds.select("subjob_id", "source_extension", "trigger_extension")
    is_trigger = F.col("file_name").endswith(F.col("trigger_extension"))
    return (
        listed.join(cfg, "subjob_id")
        .withColumn("is_trigger", is_trigger)
        .withColumn("is_candidate", ~F.col("is_trigger"))
        .withColumn(
            "is_data", F.col("is_candidate") & F.col("file_name").endswith(F.col("source_extension"))
        )
        .drop("source_extension", "trigger_extension")
    )


def classified_objects(feeds: DataFrame, objects: DataFrame) -> DataFrame:
    """Folder objects labelled trigger / candidate / data file, with their key and size."""
    return label_objects(feeds, folder_objects(feeds, objects))


def rank_within(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add ``name_rank``: the 1-based position of each row by ``order`` within ``group``.

    A window per group would hold a hot group (one feed with millions of
    files) in one task.  Instead the rows are range-partitioned and sorted by
    (group, order), each row takes its index within its partition, and a
    group's rank is that index plus the rows of the group in earlier
    partitions -- read from one small row per (partition, group).  ``order``
    must be unique within a group.

    The placed rows are written once and read back for both steps: range
    boundaries are sampled, so partitioning twice could place rows differently.
    """
    keys = [*group, order]
    spark = rows.sparkSession
    path = fresh_dir(spark, "ranked")
    (
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33))
        .write.parquet(path)
    )
    placed = spark.read.parquet(path)
    pieces = placed.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_idx").alias("_first")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    return (
        placed.join(pieces, ["_part", *group])
        .withColumn("name_rank", (F.col("_idx") - F.col("_first") + F.col("_before") + 1).cast("bigint"))
        .drop("_part", "_idx", "_rows", "_first", "_before")
    )


def classify_files(feeds: DataFrame, objects: DataFrame) -> DataFrame:
    """Label each folder object and rank it by name among objects of its kind.

    name_rank is the 1-based position by file_name (binary order) among the
    feed's objects with the same is_trigger value.
    """
    labelled = classified_objects(feeds, objects).select(
        "subjob_id", "file_name", "is_trigger", "is_candidate", "is_data"
    )
    return rank_within(labelled, ["subjob_id", "is_trigger"], "file_name").select(
        "subjob_id", "file_name", "is_trigger", "is_candidate", "is_data", "name_rank"
    )
