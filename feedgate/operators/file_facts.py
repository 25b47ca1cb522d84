"""A stored table of what validation needs to know of every data file's text.

Reading text is what a validation run spends its time on, and most files of a landing zone
are those of the run before.  The table keeps each file's header and record count under its
content tag, so a refresh reads only files that are new or have another tag.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.records import FILE_KEY, data_files, file_lines, first_lines, record_counts
from feedgate.session import fresh_dir, written
from feedgate.sources.commits import CommitLog

FACTS = "subjob_id long, file_name string, etag string, header string, row_cnt long, read_in int"


def stored_facts(log: CommitLog, spark) -> tuple[int, DataFrame]:
    """The number of refreshes so far and the facts they left."""
    number, folder = log.latest()
    return number, spark.read.schema(FACTS).parquet(folder) if folder else spark.createDataFrame([], FACTS)


def refresh_file_facts(
    feeds: DataFrame, objects: DataFrame, text_of: Callable[[DataFrame], DataFrame], log: CommitLog
) -> DataFrame:
    """Brings the stored facts up to date with a listing and returns them: one row per data file.

    ``text_of`` gives the lines (object_key, line_no, line) of the files it is asked for and
    is asked only for new and changed ones.  ``read_in`` is the refresh that read the file.
    Files no longer listed lose their row.
    """
    spark = feeds.sparkSession
    files = written(data_files(feeds, objects).join(objects.select("object_key", "etag"), "object_key"), "listed-files")
    while True:
        number, known = stored_facts(log, spark)
        tagged = [*FILE_KEY, "etag"]
        changed = written(files.join(known, tagged, "left_anti"), "changed-files")
        lines = text_of(changed)
        read = (
            changed.join(first_lines(changed, lines).select(*FILE_KEY, "header"), FILE_KEY, "left")
            .join(record_counts(file_lines(changed, lines)), FILE_KEY, "left")
            .select(*tagged, "header", F.coalesce("row_cnt", F.lit(0)).alias("row_cnt"), F.lit(number + 1).alias("read_in"))
        )
        folder = fresh_dir(spark, "file-facts")
        known.join(files, tagged, "left_semi").select(read.columns).unionByName(read).write.parquet(folder)
        if log.commit(number + 1, folder):
            return spark.read.schema(FACTS).parquet(folder)
