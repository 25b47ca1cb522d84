"""CSV records rebuilt from physical lines, checked against Python's csv reader.

The test reads each data file's lines on the driver (the test tables are
small), joins them into the file's text and parses it with the standard
library; the Spark results must agree record for record.
"""

from __future__ import annotations

import csv
import io
from collections import Counter, defaultdict

import pytest

from feedgate.plans import jobs

BOM = "﻿"


def _brute_force(spark, base):
    classified = jobs.classify_files(spark, base).where("is_data").collect()
    feeds = {r["subjob_id"]: r["source_folder"] for r in spark.read.parquet(f"{base}/feed_config.parquet").collect()}
    wanted = {f"{feeds[r['subjob_id']]}/{r['file_name']}": (r["subjob_id"], r["file_name"]) for r in classified}
    lines = defaultdict(list)
    for row in spark.read.parquet(f"{base}/object_lines.parquet").collect():
        if row["object_key"] in wanted:
            lines[row["object_key"]].append((row["line_no"], row["line"]))
    records, counts = Counter(), {}
    for key, (subjob_id, file_name) in wanted.items():
        ordered = [text for _, text in sorted(set(lines.get(key, [])))]
        cleaned = [t[:-1] if t.endswith("\r") else t for t in ordered]
        if cleaned:
            cleaned[0] = cleaned[0][1:] if cleaned[0].startswith(BOM) else cleaned[0]
        body = "\n".join(cleaned[1:])
        n = 0
        if len(cleaned) > 1:
            for fields in csv.reader(io.StringIO(body, newline=""), strict=False):
                # An empty or white-space-only line is not a record.
                if not fields or (len(fields) == 1 and (fields[0] == "" or fields[0].isspace())):
                    continue
                n += 1
                records[(subjob_id, file_name, n, tuple(fields))] += 1
        counts[(subjob_id, file_name)] = n
    return records, counts


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_csv_scan_and_counts_match_csv_reader(spark, request, tables):
    base = request.getfixturevalue(tables)
    want_records, want_counts = _brute_force(spark, base)
    got_records = Counter(
        (r["subjob_id"], r["file_name"], r["record_no"], tuple(r["fields"])) for r in jobs.csv_scan(spark, base).collect()
    )
    assert got_records == want_records
    got_counts = {(r["subjob_id"], r["file_name"]): r["row_cnt"] for r in jobs.file_row_counts(spark, base).collect()}
    assert got_counts == want_counts
