"""Ranking by name within groups agrees with a window, also when one group spans many partitions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedgate.operators.inventory import classify_files, rank_within


def test_rank_matches_window_with_a_hot_group(spark):
    # One hot group of 20k names and many small groups, made up for the test.
    rows = [(17, True, f"chunk_{i:06d}") for i in range(20000)]
    rows += [(g, g % 2 == 0, f"f{j}") for g in range(1, 60) for j in range(g % 7)]
    df = spark.createDataFrame(rows, "subjob_id bigint, is_trigger boolean, file_name string").repartition(5)
    # Keep the range partitions apart so the hot group really spans several of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = rank_within(df, ["subjob_id", "is_trigger"], "file_name").cache()
        spans = got.where("subjob_id = 17").select(F.spark_partition_id().alias("p")).distinct().count()
        got.count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spans > 1
    by_kind = Window.partitionBy("subjob_id", "is_trigger").orderBy("file_name")
    want = df.withColumn("name_rank", F.row_number().over(by_kind).cast("bigint"))
    cols = ["subjob_id", "is_trigger", "file_name", "name_rank"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_classified_files_keep_every_object_of_a_large_listing(spark):
    """A listing of 200,000 objects, made up for the test, with default adaptive settings."""
    feeds = spark.createDataFrame([(7, "big", ".csv", ".trg")], "subjob_id long, source_folder string, source_extension string, trigger_extension string")
    name = F.concat(F.lit("big/f"), F.lpad(F.col("id") * 7919 % 200_000, 6, "0"), F.when(F.col("id") % 10 == 0, ".trg").otherwise(".csv"))
    objects = spark.range(200_000).select(name.alias("object_key"), F.lit(1).cast("long").alias("size_bytes"), F.current_timestamp().alias("last_modified"))
    got = classify_files(feeds, objects)
    by_kind = Window.partitionBy("subjob_id", "is_trigger").orderBy("file_name")
    wrong = got.withColumn("want", F.row_number().over(by_kind)).agg(F.count("*").alias("rows"), F.count_if(F.col("want") != F.col("name_rank")).alias("wrong")).first()
    assert tuple(wrong) == (200_000, 0)
