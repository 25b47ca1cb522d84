"""Continuous validation: name checks on arrival, record counts and audit status.

Each stream reads its input with Structured Streaming, keeps its progress in a
checkpoint folder so a stopped job resumes without loss or repetition, and
writes its result to a sink folder:

* :func:`validate_arrivals` checks every newly listed candidate's name.  The
  name check depends only on the name and its feed's settings, so each
  micro-batch is checked on its own and appended to the sink under its batch
  id; a replayed batch overwrites its own folder, which makes the sink
  exactly-once.
* :func:`record_counts` keeps *stretches* of lines in the streaming state store: a
  few numbers say how many records begin in a stretch and how it moves the CSV
  quote state.  Neighbouring stretches are merged as soon as they meet, so the
  state holds one stretch per million lines, in whatever order the lines come.
* :func:`audit_status` de-duplicates audit rows in the streaming state store
  and keeps per-feed pass and fail counts with a streaming aggregation,
  rewriting the small per-feed table after every batch.

Results are read back with :func:`arrivals_result`, :func:`counts_result` and
:func:`status_result`.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedgate import codes
from feedgate.functions.csvtext import clean_line, is_blank, quote_transition
from feedgate.operators import history, names, records


def _batch_dir(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch={batch_id}"


def validate_arrivals(
    feeds: DataFrame,
    arrivals: DataFrame,
    sink: str,
    checkpoint: str,
    as_of: _dt.date = codes.DEFAULT_AS_OF,
) -> StreamingQuery:
    """Start checking the names of objects as they are listed.

    ``arrivals`` is a stream of ``landing_objects`` rows.  Each candidate gives
    one row: subjob_id, file_name, passed, reason, arrived_at.
    """

    def check(batch: DataFrame, batch_id: int) -> None:
        checked = names.check_file_names(feeds, batch, as_of)
        arrived = batch.select("object_key", F.col("last_modified").alias("arrived_at"))
        keys = feeds.select("subjob_id", "source_folder")
        out = (
            checked.join(keys, "subjob_id")
            .withColumn("object_key", F.concat_ws("/", "source_folder", "file_name"))
            .join(arrived, "object_key")
            .select("subjob_id", "file_name", "passed", "reason", "arrived_at")
        )
        out.write.mode("overwrite").parquet(_batch_dir(sink, batch_id))

    return (
        arrivals.writeStream.foreachBatch(check)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def arrivals_result(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop("batch")


# Lines of a file that share a key of the state: a long file is spread over several.
STATE_LINES = 1 << 20

STRETCHES = "subjob_id bigint, file_name string, part bigint, first_line bigint, last_line bigint, end0 int, end1 int, starts0 bigint, starts1 bigint"


def _stretches(lines: pd.DataFrame) -> list[list[int]]:
    """The unbroken stretches of some lines: first and last line, end state and records begun for both start states."""
    lines = lines.drop_duplicates("line_no").sort_values("line_no")
    number, ends = lines["line_no"].to_numpy(), lines[["end0", "end1"]].to_numpy()
    begun = np.concatenate([[0], np.cumsum(~lines["blank"].to_numpy())])
    # Only lines with quotes change the state; between them it stays as it is.
    moving = np.flatnonzero((ends != (0, 1)).any(1))
    found = []
    for cut in np.split(np.arange(len(number)), np.flatnonzero(np.diff(number) != 1) + 1):
        low, high = cut[0], cut[-1] + 1
        inner = moving[np.searchsorted(moving, low) : np.searchsorted(moving, high)].tolist()
        totals, states = [], []
        for state in (0, 1):
            at, total = low, 0
            for line in inner:
                total += 0 if state else begun[line + 1] - begun[at]
                state, at = ends[line][state], line + 1
            totals.append(int(total + (0 if state else begun[high] - begun[at])))
            states.append(int(state))
        found.append([int(number[low]), int(number[high - 1]), *states, *totals])
    return found


def _merged(stretches: list[list[int]]) -> list[list[int]]:
    """The stretches in order, neighbours joined; a line that came before counts once."""
    out: list[list[int]] = []
    for stretch in sorted(stretches):
        if out and stretch[1] <= out[-1][1]:
            continue
        if out and stretch[0] == out[-1][1] + 1:
            first, _, *ends, starts0, starts1 = out[-1]
            out[-1] = [first, stretch[1], *(stretch[2 + e] for e in ends), starts0 + stretch[4 + ends[0]], starts1 + stretch[4 + ends[1]]]
        else:
            out.append(stretch)
    return out


def _keep(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    held = json.loads(state.get[0]) if state.exists else []
    for batch in batches:
        held = _merged(held + _stretches(batch))
    state.update((json.dumps(held),))
    yield pd.DataFrame([(*key, *stretch) for stretch in held], columns=[c.split()[0] for c in STRETCHES.split(", ")])


def record_counts(feeds: DataFrame, objects: DataFrame, lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Start counting records per data file as ``lines`` (``object_lines`` rows) stream in."""
    text, header = clean_line(F.col("line"), F.col("line_no")), F.col("line_no") == 1
    end0, end1 = quote_transition(text)
    # The header begins no record and ends outside quotes.
    summary = records.file_lines(records.data_files(feeds, objects), lines).select(
        *records.FILE_KEY,
        ((F.col("line_no") - 1) / STATE_LINES).cast("bigint").alias("part"),
        "line_no",
        F.when(header, 0).otherwise(end0).alias("end0"),
        F.when(header, 1).otherwise(end1).alias("end1"),
        (header | is_blank(text)).alias("blank"),
    )
    kept = summary.groupBy(*records.FILE_KEY, "part").applyInPandasWithState(
        _keep, STRETCHES, "stretches string", "update", GroupStateTimeout.NoTimeout
    )
    return (
        kept.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: batch.write.mode("overwrite").parquet(_batch_dir(sink, batch_id)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def counts_result(spark: SparkSession, sink: str) -> DataFrame:
    """Each file's record count, from the stretches that were last written for its parts."""
    rows = spark.read.schema(f"{STRETCHES}, batch bigint").parquet(sink)
    part = [*records.FILE_KEY, "part"]
    stretch = F.struct("first_line", "end0", "end1", "starts0", "starts1")
    latest = rows.groupBy(*part, "batch").agg(F.collect_list(stretch).alias("stretches")).groupBy(*part).agg(F.max_by("stretches", "batch").alias("stretches"))
    in_order = F.array_sort(F.flatten(F.collect_list("stretches")))
    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("bigint").alias("count"))
    total = F.aggregate(
        "stretches",
        start,
        lambda done, s: F.struct(
            F.when(done["state"] == 0, s["end0"]).otherwise(s["end1"]).alias("state"),
            (done["count"] + F.when(done["state"] == 0, s["starts0"]).otherwise(s["starts1"])).alias("count"),
        ),
        lambda done: done["count"],
    )
    return latest.groupBy(*records.FILE_KEY).agg(in_order.alias("stretches")).select(*records.FILE_KEY, total.alias("row_cnt"))


def audit_status(audit_rows: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Start keeping per-feed pass and fail counts over a stream of audit rows."""
    typed = history.audit_history_typed(audit_rows).dropDuplicates()
    status = typed.groupBy("subjob_id").agg(
        F.count_if(F.col("validation_result") == codes.PASS).alias("passes"),
        F.count_if(F.col("validation_result") == codes.FAIL).alias("fails"),
        F.max("batch_rundate").alias("last_batch_rundate"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(sink, batch_id))

    return (
        status.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def status_result(spark: SparkSession, sink: str) -> DataFrame:
    """The per-feed table written by the latest batch."""
    rows = spark.read.parquet(sink)
    last = rows.agg(F.max("batch").alias("batch"))
    return rows.join(last, "batch", "left_semi").select(
        "subjob_id",
        F.col("passes").cast("bigint").alias("passes"),
        F.col("fails").cast("bigint").alias("fails"),
        "last_batch_rundate",
    )
