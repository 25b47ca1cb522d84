"""Streams end in the same state as the batch jobs, however the input is split into batches."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from feedgate.operators import history, records
from feedgate.plans import jobs
from feedgate.sources.tables import Landing, read_stream
from feedgate.streaming import streams

from conftest import rows_of_spark


def test_arrivals_equal_name_checks(spark, sf01):
    got = jobs.stream_validate_arrivals(spark, sf01)
    objects = spark.read.parquet(f"{sf01}/landing_objects.parquet")
    feeds = spark.read.parquet(f"{sf01}/feed_config.parquet").select("subjob_id", "source_folder")
    want = (
        jobs.check_file_names(spark, sf01)
        .join(feeds, "subjob_id")
        .join(objects.select("object_key", F.col("last_modified").alias("arrived_at")),
              F.concat_ws("/", "source_folder", "file_name") == F.col("object_key"))
        .select("subjob_id", "file_name", "passed", "reason", "arrived_at")
    )
    assert rows_of_spark(got) == rows_of_spark(want)


def test_audit_status_equals_history_counts(spark, sf01):
    got = jobs.stream_audit_status(spark, sf01)
    clean = history.audit_history_clean(Landing.from_parquet(spark, sf01).history)
    want = clean.groupBy("subjob_id").agg(
        F.count_if(F.col("validation_result") == "Pass").alias("passes"),
        F.count_if(F.col("validation_result") == "Fail").alias("fails"),
        F.max("batch_rundate").alias("last_batch_rundate"),
    )
    assert rows_of_spark(got) == rows_of_spark(want)


@pytest.mark.parametrize("pieces", [1, 5])
def test_record_counts_over_split_line_batches(spark, sf01, pieces):
    t = Landing.from_parquet(spark, sf01)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Cut the lines into files that arrive one per micro-batch, so a file's
    # lines (and its quoted multi-line records) are spread over batches.
    (
        t.lines.withColumn("piece", F.pmod(F.xxhash64("object_key", "line_no"), F.lit(pieces)))
        .repartition(pieces, "piece")
        .write.partitionBy("piece")
        .parquet(f"{folder}/lines")
    )
    stream = (
        spark.readStream.schema(t.lines.schema)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(f"{folder}/lines")
    )
    streams.record_counts(
        t.feeds, t.objects, stream, f"{folder}/sink", f"{folder}/checkpoint"
    ).awaitTermination()
    got = streams.counts_result(spark, f"{folder}/sink")
    # Once all lines are there, a file is one stretch, however its lines came.
    last = spark.read.parquet(f"{folder}/sink").groupBy(*records.FILE_KEY, "batch").count().groupBy(*records.FILE_KEY).agg(F.max_by("count", "batch").alias("n"))
    assert last.where("n > 1").count() == 0
    with_lines = t.lines.select("object_key").distinct()
    files = records.data_files(t.feeds, t.objects).join(with_lines, "object_key", "left_semi")
    want = records.file_row_counts(t.feeds, t.objects, t.lines).join(
        files.select(*records.FILE_KEY), records.FILE_KEY, "left_semi"
    )
    assert rows_of_spark(got) == rows_of_spark(want)


def test_audit_status_takes_many_small_files_at_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up audit rows: each feed has a run a day, written twice, and every third one fails.
    days = spark.range(27).select(
        F.lit("1").alias("rule_id"),
        (F.col("id") % 2).cast("string").alias("subjob_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("batch_rundate"),
        F.lit("1").alias("job_runid"),
        F.lit("check_header").alias("validation_rule"),
        F.when(F.col("id") % 3 == 0, "Fail").otherwise("Pass").alias("validation_result"),
        *(F.lit("").alias(name) for name in ("source_cnt", "target_cnt", "comments")),
        F.lit("2024-02-01").alias("batchdate"),
    )
    days.union(days).repartition(9).write.parquet(f"{folder}/audit_results.parquet")
    query = streams.audit_status(read_stream(spark, folder, "audit_results"), f"{folder}/sink", f"{folder}/checkpoint")
    query.awaitTermination()
    got = {tuple(map(str, row)) for row in streams.status_result(spark, f"{folder}/sink").collect()}
    assert got == {("0", "9", "5", "2024-01-27"), ("1", "9", "4", "2024-01-26")}
    # Every micro-batch reports on all state to Spark's driver, so their number must not grow with that of the files.
    assert [p["batchId"] for p in query.recentProgress if p["numInputRows"]] == [0]


def test_small_files_share_a_micro_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(60).repartition(12).write.parquet(f"{folder}/numbers.parquet")
    taken: dict[int, list[int]] = {}
    (
        read_stream(spark, folder, "numbers")
        .writeStream.foreachBatch(lambda batch, batch_id: taken.update({batch_id: [r["id"] for r in batch.collect()]}))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    assert {batch_id: sorted(ids) for batch_id, ids in taken.items()} == {0: list(range(60))}
