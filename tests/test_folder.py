"""A landing folder read from disk: every file, every line, and the same records as from tables."""

import bz2
import datetime as dt
import gzip
import random

import pytest

from feedgate.operators.records import csv_scan, file_row_counts
from feedgate.sources.folder import folder_lines, landing_folder_intake, listed_folder

#: Made-up files with odd names and texts.
TEXTS = {
    "sales/s_20240101.csv": 'id,note\r\n1,"two\nlines"\n\n2,plain\n',
    "sales/s_20240102.csv.gz": "﻿id,note\n1,é\n  \n",
    "sales/s_20240103.csv.bz2": 'id,note\n1,"a ""b"""\n2,last without end',
    "sales/_tmp_upload": "\n",
    "sales/.hidden": "x\r\n\r\n y \n\n",
    "sales/notes+v2 final%20.csv": "a b\x0bc\x85d\n",
    "sales/empty.csv": "",
    "sales/empty.csv.bz2": "",
    "sales/deep/er/ü=1": "below\n",
    "top.txt": "top",
}


def packed(name, text):
    data = text.encode()
    return data if not data else gzip.compress(data) if name.endswith(".gz") else bz2.compress(data) if name.endswith(".bz2") else data


def lines_of(text):
    return text.removesuffix("\n").split("\n") if text else [None]


@pytest.fixture
def root(tmp_path):
    for name, text in TEXTS.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(packed(name, text))
    (tmp_path / "nothing here").mkdir()
    return tmp_path


def test_every_file_and_line_is_taken_in(spark, root):
    got = sorted(map(tuple, landing_folder_intake(spark, f"file://{root}").collect()), key=repr)
    want = [(k, None if line is None else i, line) for k, t in TEXTS.items() for i, line in enumerate(lines_of(t), 1)]
    assert got == sorted(want, key=repr)
    listed = {r["object_key"]: r for r in listed_folder(spark, str(root)).collect()}
    assert {k: r["size_bytes"] for k, r in listed.items()} == {k: len(packed(k, t)) for k, t in TEXTS.items()}
    assert abs(listed["top.txt"]["last_modified"] - dt.datetime.now()) < dt.timedelta(days=1)


@pytest.mark.parametrize("range_bytes", [1, 7, 40_000, 150_000])
def test_lines_are_numbered_across_ranges(spark, tmp_path, range_bytes):
    rng = random.Random(5)
    small = "".join(rng.choice(["\n", "ab", "", "cde"]) + "\n" for _ in range(40)) + "end"
    big = "".join("".join(rng.choices("abcdefgh0123456789", k=rng.choice([0, 5, 90]))) + "\n" for _ in range(20_000))
    texts = {"a": small, "b": small + "\n"} if range_bytes < 10 else {"a": big, "b.bz2": big, "c.gz": big, "d.bz2": "x" * 3_000_000}
    for name, text in texts.items():
        # The least level gives the smallest blocks.
        data = bz2.compress(text.encode(), 1) if name.endswith(".bz2") else packed(name, text)
        (tmp_path / name).write_bytes(data)
    lines = folder_lines(listed_folder(spark, str(tmp_path)), str(tmp_path), range_bytes)
    got = {(r["object_key"], r["line_no"]): r["line"] for r in lines.toLocalIterator()}
    assert got == {(k, i): line for k, t in texts.items() for i, line in enumerate(lines_of(t), 1)}


def test_an_unreadable_file_fails_before_any_output(spark, root):
    whole = gzip.compress(b"id,note\n" * 1000)
    (root / "sales/cut.csv.gz").write_bytes(whole[: len(whole) // 2])
    with pytest.raises(Exception, match="EOFError|Compressed file ended"):
        landing_folder_intake(spark, str(root))


def test_records_from_files_equal_those_from_tables(spark, root):
    feeds = spark.createDataFrame(
        [(i, "sales", end, ".trg", "id|note") for i, end in enumerate([".csv", ".csv.gz", ".csv.bz2"])],
        "subjob_id long, source_folder string, source_extension string, trigger_extension string, headers string",
    )
    rows = [(k, i, line) for k, t in TEXTS.items() if t for i, line in enumerate(lines_of(t), 1)]
    table = spark.createDataFrame(rows, "object_key string, line_no long, line string")
    listing = listed_folder(spark, str(root))
    read = landing_folder_intake(spark, str(root))
    for job in (csv_scan, file_row_counts):
        got = sorted(map(tuple, job(feeds, listing, read).collect()), key=repr)
        assert got == sorted(map(tuple, job(feeds, listing, table).collect()), key=repr)
    assert (0, "s_20240101.csv", 1, ["1", "two\nlines"]) in map(tuple, csv_scan(feeds, listing, read).collect())
