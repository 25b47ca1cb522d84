"""The curated area: accepted records stored per file, and brought up to date file by file.

What earlier jobs stored stays as it was written.  A refresh adds the records of new and
changed files under a load of their own, and then commits a small table that names, for each
file replaced so far, the load that holds its records.  Reading takes each file's records
from its load and all other rows from the original table.  A refresh that stops half-way has
committed nothing, so its rows are never read and the next refresh does the work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.joins import join_to_listing
from feedgate.operators.records import FILE_KEY, file_lines, records
from feedgate.session import written
from feedgate.sources.commits import CommitLog

FILES = "subjob_id long, file_name string, mark string, load string"
ROWS = "subjob_id long, file_name string, record_no long, fields array<string>"


def bound_values(fields: F.Column, headers: F.Column) -> F.Column:
    """One value per name of the headers, in their order: null where the record has none, surplus values dropped."""
    return F.transform(F.split(headers, "[|]"), lambda _, at: F.get(fields, at))


class CuratedArea:
    """The curated records of ``original`` and all later refreshes, which are stored below ``path``."""

    def __init__(self, original: DataFrame, path: str):
        self.spark, self.path = original.sparkSession, path.rstrip("/")
        self.original = original.select("subjob_id", "file_name", "record_no", "fields")
        self.log = CommitLog(self.spark, f"{self.path}/log")

    def _replaced(self, folder: str | None) -> DataFrame:
        """The files that refreshes have replaced, each with the load that holds its records."""
        return self.spark.read.schema(FILES).parquet(folder) if folder else self.spark.createDataFrame([], FILES)

    def rows(self) -> DataFrame:
        """Every row of the curated area."""
        _, folder = self.log.latest()
        if folder is None:
            return self.original
        files = self._replaced(folder)
        kept = join_to_listing(self.original, files.select(*FILE_KEY), FILE_KEY, "left_anti")
        loads = self.spark.read.schema(f"{ROWS}, load string").parquet(f"{self.path}/rows")
        current = join_to_listing(loads, files.select(*FILE_KEY, "load"), [*FILE_KEY, "load"])
        return kept.unionByName(current.drop("load"))

    def refresh(self, feeds: DataFrame, accepted: DataFrame, lines: DataFrame) -> int:
        """Replaces the rows of each accepted file by its records; returns how many files were new or changed.

        ``accepted``: subjob_id, file_name, object_key and etag.  A file that was stored from
        the same content and for the same headers is not read again.
        """
        expected = feeds.select("subjob_id", "headers")
        marked = accepted.join(expected, "subjob_id").withColumn("mark", F.sha2(F.concat_ws("\n", "etag", "headers"), 256))
        while True:
            number, folder = self.log.latest()
            known = self._replaced(folder)
            load = uuid.uuid4().hex
            changed = written(marked.join(known, [*FILE_KEY, "mark"], "left_anti").withColumn("load", F.lit(load)), "changed-files")
            count = changed.count()
            if not count:
                return 0
            found = join_to_listing(records(file_lines(changed, lines)), expected, "subjob_id")
            rows = found.select(*FILE_KEY, "record_no", bound_values(F.col("fields"), F.col("headers")).alias("fields"))
            rows.write.parquet(f"{self.path}/rows/load={load}")
            others = known.join(changed, FILE_KEY, "left_anti")
            others.unionByName(changed.select(others.columns)).write.parquet(f"{self.path}/files/{load}")
            if self.log.commit(number + 1, f"{self.path}/files/{load}"):
                return count
