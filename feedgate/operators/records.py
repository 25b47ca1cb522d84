"""CSV records of delivered files, rebuilt from one-row-per-physical-line text.

A data file's text is its ``object_lines`` in ``line_no`` order.  Line 1 is the
header; the records follow.  A record usually fills one line, but a quoted field
may hold line breaks, so a record can span lines: whether line *i* starts a
record depends on the quote state left by every earlier line.  That is a prefix
scan, done here without ever sending one file to one task:

* Each line is a map of the quote state (inside or outside a quoted field) from
  its start to its end.  Written as ``out = (in AND a) XOR b`` it is the pair
  ``(a, b)``: ``(1, 0)`` keeps the state, ``(1, 1)`` flips it and ``(0, c)``
  sets it to ``c``.  Such maps compose associatively.
* Lines are cut into fixed blocks of ``BLOCK`` lines.  Window functions over
  ``(file, block)`` give each line the composition of the lines before it in
  its block; an aggregate gives each block's whole composition.
* A window over each file's few block summaries gives the state at every block
  start, which is joined back to the lines.

Per-block record counts are kept for both possible block start states, so row
counts come from the block summaries alone and the line-level join is needed
only to assemble record text.  For that the scanned lines are stored once, since
the block summaries and the records of one and of several lines all read them.
Where an earlier step has summed up the blocks already, the lines are placed in
their records as they are scanned, and only that is stored.  All expressions are built-in (JVM-side regular
expressions), and the one aggregate that concatenates lines touches only the
lines of multi-line records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.csvtext import (
    clean_line,
    header_text,
    is_blank,
    quote_transition,
    split_fields,
)
from feedgate.operators.inventory import classified_objects
from feedgate.operators.joins import join_to_listing
from feedgate.session import written

# Lines per scan block: bounds the rows one window partition holds.
BLOCK = 4096

FILE_KEY = ["subjob_id", "file_name"]


def data_files(feeds: DataFrame, objects: DataFrame) -> DataFrame:
    """Every data file of every feed: subjob_id, file_name, object_key, size_bytes."""
    return (
        classified_objects(feeds, objects)
        .where("is_data")
        .select("subjob_id", "file_name", "object_key", "size_bytes", "last_modified")
    )


def file_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The physical lines of the given files: subjob_id, file_name, line_no, line."""
    keys = files.select("object_key", "subjob_id", "file_name")
    return join_to_listing(lines.select("object_key", "line_no", "line"), keys, "object_key").drop("object_key")


def _prefix_state(flips_before: Column, last_set: Column) -> tuple[Column, Column]:
    """Composition ``(A, B)`` of the maps before a row, from running window values.

    ``flips_before`` counts flipping maps before the row; ``last_set`` is the
    latest setting map before it as ``struct(flips, b)``, with ``flips`` the
    flip count up to that map (null when none).
    """
    no_set = last_set.isNull()
    big_a = F.when(no_set, F.lit(1)).otherwise(F.lit(0))
    big_b = F.when(no_set, flips_before % 2).otherwise(
        F.pmod(last_set["b"] + flips_before - last_set["flips"], F.lit(2))
    )
    return big_a, big_b


def _apply(state: Column, big_a: Column, big_b: Column) -> Column:
    """The state after a composed map ``(A, B)``: ``(state AND A) XOR B``."""
    return state.bitwiseAND(big_a).bitwiseXOR(big_b)


def line_summaries(file_text: DataFrame) -> DataFrame:
    """Body lines (``line_no >= 2``) with what record splitting needs to know of them.

    Input: subjob_id, file_name, line_no, line.  Output: subjob_id, file_name,
    line_no, blk, text (the cleaned line), t0 and t1 (the line ends inside
    quotes when it starts at a record start / inside quotes) and blank.
    """
    # Shuffle raw lines by (file, block) first: the block windows need exactly
    # this distribution, and the per-line regular expressions below then run
    # in the many post-shuffle tasks instead of the scan's few splits.
    body = (
        file_text.where(F.col("line_no") >= 2)
        .select(*FILE_KEY, "line_no", (F.col("line_no") / F.lit(BLOCK)).cast("bigint").alias("blk"), "line")
        .repartition(*FILE_KEY, "blk")
        .select(*FILE_KEY, "line_no", "blk", clean_line(F.col("line"), F.col("line_no")).alias("text"))
    )
    t0, t1 = quote_transition(F.col("text"))
    return body.withColumn("t0", t0).withColumn("t1", t1).withColumn("blank", is_blank(F.col("text")))


def record_lines(file_text: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """Resolve record boundaries of body lines (``line_no >= 2``).

    Input: subjob_id, file_name, line_no, line, and the :func:`record_blocks` of these files
    if they are known.  Output: subjob_id, file_name, line_no, text, state (0 = the line starts
    outside quotes), start (the line starts a record), ends_open (a record started here
    continues on the next line), record_no.
    """
    body = _scanned_lines(line_summaries(file_text))
    if blocks is None:
        body = written(body.drop("t1", "last_set", "in_a", "in_b"), "scanned-lines")
        blocks = _block_starts(body)
    lines = _with_block_starts(body, blocks)
    state = F.when(F.col("blk_state") == 0, F.col("s0")).otherwise(F.col("s1"))
    run = F.when(F.col("blk_state") == 0, F.col("run0")).otherwise(F.col("run1"))
    return lines.select(
        *FILE_KEY,
        "line_no",
        "text",
        state.alias("state"),
        ((state == 0) & ~F.col("blank")).alias("start"),
        (F.col("t0") == 1).alias("ends_open"),
        (F.col("starts_before") + run).cast("bigint").alias("record_no"),
    )


def record_blocks(file_text: DataFrame) -> DataFrame:
    """Where records stand at each block of body lines, from one reading of the text.

    Columns: subjob_id, file_name, blk, blk_state (1 = the block starts inside quotes),
    starts (records begun in it) and starts_before (those begun in the file before it).
    """
    return _block_starts(_scanned_lines(line_summaries(file_text)))


def _start_columns() -> tuple[Column, Column]:
    """1 where a line starts a record, if its block starts outside / inside quotes."""
    return tuple(((F.col(state) == 0) & ~F.col("blank")).cast("int") for state in ("s0", "s1"))


def _scanned_lines(summary: DataFrame) -> DataFrame:
    """:func:`line_summaries` rows with their start state and the records begun up to them in
    their block, for both possible start states of the block."""
    body = (
        summary.withColumn("a", F.when(F.col("t0") == F.col("t1"), F.lit(0)).otherwise(F.lit(1)))
        .withColumn("b", F.col("t0"))
        .withColumn("flip", F.when((F.col("a") == 1) & (F.col("b") == 1), 1).otherwise(0))
    )
    in_blk = Window.partitionBy(*FILE_KEY, "blk").orderBy("line_no")
    upto = in_blk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_blk.rowsBetween(Window.unboundedPreceding, -1)
    body = body.withColumn("flips_upto", F.sum("flip").over(upto)).withColumn(
        "last_set",
        F.last(
            F.when(F.col("a") == 0, F.struct(F.col("flips_upto").alias("flips"), F.col("b").alias("b"))),
            ignorenulls=True,
        ).over(before),
    )
    in_a, in_b = _prefix_state(F.col("flips_upto") - F.col("flip"), F.col("last_set"))
    body = body.withColumn("in_a", in_a).withColumn("in_b", in_b)
    # Start state of the line for both possible block start states.
    s_if0 = _apply(F.lit(0), F.col("in_a"), F.col("in_b"))
    s_if1 = _apply(F.lit(1), F.col("in_a"), F.col("in_b"))
    body = body.withColumn("s0", s_if0).withColumn("s1", s_if1)
    start0, start1 = _start_columns()
    return body.withColumn("run0", F.sum(start0).over(upto)).withColumn("run1", F.sum(start1).over(upto))


def _block_starts(body: DataFrame) -> DataFrame:
    """:func:`record_blocks` from :func:`_scanned_lines` rows."""
    # Whole-block composition and record counts for both start states.
    start0, start1 = _start_columns()
    last = F.max(F.when(F.col("a") == 0, F.struct("line_no", F.col("flips_upto").alias("flips"), "b")))
    blk = body.groupBy(*FILE_KEY, "blk").agg(
        F.min("a").alias("a"),
        F.sum("flip").alias("flips"),
        last.alias("last_set"),
        F.sum(start0).alias("starts0"),
        F.sum(start1).alias("starts1"),
    )
    blk_b = F.when(F.col("last_set").isNull(), F.col("flips") % 2).otherwise(
        F.pmod(F.col("last_set")["b"] + F.col("flips") - F.col("last_set")["flips"], F.lit(2))
    )
    blk = blk.withColumn("b", blk_b).withColumn(
        "flip", F.when((F.col("a") == 1) & (F.col("b") == 1), 1).otherwise(0)
    )
    by_file = Window.partitionBy(*FILE_KEY).orderBy("blk")
    f_upto = by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    f_before = by_file.rowsBetween(Window.unboundedPreceding, -1)
    blk = blk.withColumn("flips_upto", F.sum("flip").over(f_upto)).withColumn(
        "prev_set",
        F.last(
            F.when(F.col("a") == 0, F.struct(F.col("flips_upto").alias("flips"), F.col("b").alias("b"))),
            ignorenulls=True,
        ).over(f_before),
    )
    _, start_state = _prefix_state(F.col("flips_upto") - F.col("flip"), F.col("prev_set"))
    blk = blk.withColumn("blk_state", start_state)
    blk = blk.withColumn(
        "starts", F.when(F.col("blk_state") == 0, F.col("starts0")).otherwise(F.col("starts1"))
    )
    blk = blk.withColumn(
        "starts_before",
        F.coalesce(F.sum("starts").over(f_before), F.lit(0)),
    )
    return blk.select(*FILE_KEY, "blk", "blk_state", "starts", "starts_before")


def _with_block_starts(body: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each line with its block's start state and the records begun before the block.

    Both are 0 in the first block of a file, so only later blocks are joined: one row
    for ``BLOCK`` lines at most, however many files there are.
    """
    later = blocks.where((F.col("blk_state") != 0) | (F.col("starts_before") != 0))
    later = written(later.select(*FILE_KEY, "blk", "blk_state", "starts_before"), "block-starts")
    joined = join_to_listing(body, later, [*FILE_KEY, "blk"], "left")
    return joined.fillna(0, ["blk_state", "starts_before"])


def records(file_text: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """One row per CSV record: subjob_id, file_name, record_no, fields (array of text).

    ``blocks``: the :func:`record_blocks` of these files, if an earlier step has found them.
    """
    lines = (
        record_lines(file_text, blocks)
        .where(F.col("start") | (F.col("state") == 1))
        .select(*FILE_KEY, "record_no", "line_no", "text", (F.col("start") & ~F.col("ends_open")).alias("whole"))
    )
    if blocks is not None:
        # Read twice below; stretches without records of several lines are skipped the second time.
        lines = written(lines, "record-lines")
    single = lines.where("whole").select(*FILE_KEY, "record_no", F.col("text").alias("record_text"))
    multi = (
        lines.where("NOT whole")
        .groupBy(*FILE_KEY, "record_no")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
        .select(
            *FILE_KEY,
            "record_no",
            F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("record_text"),
        )
    )
    return single.unionByName(multi).select(
        *FILE_KEY, "record_no", split_fields(F.col("record_text")).alias("fields")
    )


def record_counts(file_text: DataFrame) -> DataFrame:
    """Records per file that has body lines: subjob_id, file_name, row_cnt."""
    return block_counts(record_blocks(file_text))


def block_counts(blocks: DataFrame) -> DataFrame:
    """Records per file from its :func:`record_blocks`: subjob_id, file_name, row_cnt."""
    return blocks.groupBy(*FILE_KEY).agg(F.sum("starts").cast("bigint").alias("row_cnt"))


def csv_scan(feeds: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Every data file read as header-led CSV: one row per record of text fields."""
    return records(file_lines(data_files(feeds, objects), lines))


def file_row_counts(feeds: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Records per data file, header excluded; zero-byte and header-only files count 0."""
    files = data_files(feeds, objects)
    counts = record_counts(file_lines(files, lines))
    return (
        files.select(*FILE_KEY)
        .join(counts, FILE_KEY, "left")
        .select(*FILE_KEY, F.coalesce("row_cnt", F.lit(0)).cast("bigint").alias("row_cnt"))
    )


def first_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Line 1 of each file that has one: subjob_id, file_name, raw_line, header."""
    keys = files.select("object_key", "subjob_id", "file_name")
    return (
        join_to_listing(lines.where(F.col("line_no") == 1).select("object_key", F.col("line").alias("raw_line")), keys, "object_key")
        .select(
            *FILE_KEY,
            "raw_line",
            header_text(clean_line(F.col("raw_line"), F.lit(1))).alias("header"),
        )
    )


def file_headers(feeds: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Each data file's header (null for a zero-byte file) and raw first line."""
    files = data_files(feeds, objects)
    return files.select(*FILE_KEY).join(first_lines(files, lines), FILE_KEY, "left")
