"""Taking in a real landing folder: its listing, and the text of all its files line by line.

Spark's own file sources skip empty files and names that begin with ``_`` or ``.``, and do
not number lines.  Here the folder is listed on the executors, one level of folders at a
time, and every file is cut into byte ranges that are read by separate tasks.  A range owns
the lines that start after its first byte, up to one that starts right at its end; the first
range also owns the file's first line.  Its lines are numbered from 1; the lines of earlier ranges of the
same file are added afterwards, from one small row per range.  bzip2 files are cut between
their blocks; gzip files can only be read from the start and are one range each.

The results have the columns of ``landing_objects`` and ``object_lines``, so every check runs
on a folder as it does on tables.
"""

from __future__ import annotations

import bz2
import gzip
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.operators.joins import join_to_listing
from feedgate.session import written
from feedgate.sources import bzip2

#: Bytes that one range holds.
RANGE = 64 << 20
CHUNK = 4 << 20

LISTING = "object_key string, size_bytes long, last_modified timestamp, etag string"


def _opened(root: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(root)
    return filesystem, path.rstrip("/")


def listed_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``, empty and hidden ones included.

    ``object_key`` is the path below the root as it is written on disk, ``etag`` changes with
    a file's size or time.  A root that does not exist raises an error.
    """

    def level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, top = _opened(root)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = filesystem.get_file_info(fs.FileSelector(f"{top}/{folder}".rstrip("/") or "/"))
                keys = [f"{folder}/{x.base_name}".removeprefix("/") for x in found]
                yield pa.record_batch(
                    [
                        pa.array(keys, pa.string()),
                        pa.array([x.size if x.is_file else None for x in found], pa.int64()),
                        pa.array([x.mtime for x in found], pa.timestamp("us", "UTC")),
                        pa.array([f"{x.size or 0:x}-{x.mtime_ns or 0:x}" for x in found], pa.string()),
                    ],
                    ["object_key", "size_bytes", "last_modified", "etag"],
                )

    folders, levels = spark.createDataFrame([("",)], "object_key string"), []
    while not levels or folders.limit(1).count():
        entries = written(folders.repartition("object_key").mapInArrow(level, LISTING), "folder-level")
        levels.append(entries.filter("size_bytes IS NOT NULL"))
        folders = entries.filter("size_bytes IS NULL").select("object_key")
    files = levels[0]
    for more in levels[1:]:
        files = files.union(more)
    return files


def _owned_lines(inside: Iterator[bytes], beyond: Iterator[bytes], first: bool) -> Iterator[list[bytes]]:
    """The lines that a range owns, from its own text and the text after it."""
    rest, skipping = b"", not first
    for data in inside:
        if skipping:
            cut = data.find(b"\n")
            if cut < 0:
                continue
            data, skipping = data[cut + 1 :], False
        lines = (rest + data).split(b"\n")
        rest = lines.pop()
        yield lines
    if skipping:
        return
    parts = [rest]
    for data in beyond:
        cut = data.find(b"\n")
        if cut >= 0:
            yield [b"".join([*parts, data[:cut]])]
            return
        parts.append(data)
    if any(parts):
        yield [b"".join(parts)]


def _chunks(read: Callable[[int], bytes], size: int | None = None) -> Iterator[bytes]:
    """The bytes that ``read`` gives, ``size`` of them or all."""
    while size is None or size > 0:
        data = read(CHUNK if size is None else min(CHUNK, size))
        if not data:
            return
        size = None if size is None else size - len(data)
        yield data


def _range_lines(filesystem: fs.FileSystem, path: str, name: str, start: int, end: int, size: int) -> Iterator[list[bytes]]:
    """The lines that start in bytes ``start`` to ``end`` of a file, decompressed by its name's ending."""
    with filesystem.open_input_file(path) as file:
        if start == 0 and end == size and name.endswith((".gz", ".bz2")):
            unpacked = gzip.open(file) if name.endswith(".gz") else bz2.open(file)
            # A file of 0 bytes is an empty text, which neither format knows.
            yield from _owned_lines(_chunks(unpacked.read) if size else iter(()), iter(()), True)
        elif name.endswith(".bz2"):
            texts = bzip2.blocks(file, start, size)
            held = []

            def inside() -> Iterator[bytes]:
                for position, text in texts:
                    if position >= end:
                        held.append(text)
                        return
                    yield text

            def beyond() -> Iterator[bytes]:
                yield from held
                for _, text in texts:
                    yield text

            yield from _owned_lines(inside(), beyond(), start == 0)
        else:
            file.seek(start)
            yield from _owned_lines(_chunks(file.read, end - start), _chunks(file.read), start == 0)


def folder_lines(files: DataFrame, root: str, range_bytes: int = RANGE) -> DataFrame:
    """The text of the listed files: object_key, line_no (from 1) and line.

    Only ``\\n`` ends a line; everything else stays as it is.  A file without text gives one
    row without number and line.  All text is read and written to the work folder first, so
    a file that cannot be read or unpacked fails the call before anything is returned.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, top = _opened(root)
        for batch in batches:
            for row in batch.to_pylist():
                key, start = row["object_key"], row["start"]
                at = 0
                for lines in _range_lines(filesystem, f"{top}/{key}", key, start, row["end"], row["size_bytes"]):
                    for cut in range(0, len(lines), 50_000):
                        part = lines[cut : cut + 50_000]
                        yield _numbered(key, start, at, part)
                        at += len(part)
                if not at and start == 0 and row["end"] == row["size_bytes"]:
                    yield _numbered(key, start, None, [None])

    whole = F.col("object_key").endswith(".gz") | (F.col("size_bytes") <= range_bytes)
    zero, step = F.lit(0).cast("long"), F.lit(range_bytes).cast("long")
    starts = F.when(whole, F.array(zero)).otherwise(F.sequence(zero, F.col("size_bytes") - 1, step))
    ranges = files.select("object_key", "size_bytes", whole.alias("whole"), F.explode(starts).alias("start")).withColumn(
        "end", F.when(F.col("whole"), F.col("size_bytes")).otherwise(F.least(F.col("start") + range_bytes, F.col("size_bytes")))
    )
    spark = files.sparkSession
    total = files.agg(F.sum("size_bytes")).first()[0] or 0
    tasks = max(int(total // range_bytes) + 1, spark.sparkContext.defaultParallelism)
    dealt = ranges.select("object_key", "size_bytes", "start", "end").repartition(tasks)
    lines = written(dealt.mapInArrow(read, "object_key string, start long, at long, line binary"), "folder-lines")

    cut = lines.join(ranges.filter("start > 0").select("object_key").distinct(), "object_key", "left_semi")
    earlier = Window.partitionBy("object_key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = cut.groupBy("object_key", "start").agg(F.count("at").alias("lines")).select(
        "object_key", "start", F.sum("lines").over(earlier).alias("before")
    )
    number = F.col("at") + F.coalesce("before", F.lit(0))
    return join_to_listing(lines, before, ["object_key", "start"], "left").select(
        "object_key", number.alias("line_no"), F.col("line").cast("string").alias("line")
    )


def _numbered(key: str, start: int, at: int | None, lines: list[bytes | None]) -> pa.RecordBatch:
    numbers = [None] if at is None else range(at + 1, at + len(lines) + 1)
    return pa.record_batch(
        [pa.array([key] * len(lines)), pa.array([start] * len(lines), pa.int64()), pa.array(numbers, pa.int64()), pa.array(lines, pa.binary())],
        ["object_key", "start", "at", "line"],
    )


def landing_folder_intake(spark: SparkSession, root: str) -> DataFrame:
    """The text of every file of a landing folder, whatever its name; see :func:`folder_lines`."""
    return folder_lines(listed_folder(spark, root), root)
