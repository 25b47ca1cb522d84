"""Curated records and file facts brought up to date: only what changed is read and replaced."""

from collections import Counter

import pytest

from feedgate.operators import file_facts
from feedgate.operators.checks import check_headers
from feedgate.operators.curation import CuratedArea
from feedgate.operators.file_facts import refresh_file_facts
from feedgate.operators.records import file_row_counts
from feedgate.plans import jobs
from feedgate.session import fresh_dir
from feedgate.sources.commits import CommitLog
from feedgate.sources.tables import Landing

FILES = "subjob_id long, file_name string, object_key string, etag string"
LINES = "object_key string, line_no long, line string"
STORED = "subjob_id long, file_name string, record_no long, fields array<string>"


def rows(df):
    return Counter((r[0], r[1], r[2], tuple(r[3]) if r[3] is not None else None) for r in df.collect())


def text(spark, **files):
    found = [(f"f/{n}.csv", i, line) for n, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(found, LINES)


@pytest.fixture(scope="module")
def feeds(spark):
    return spark.createDataFrame([(1, "a|b")], "subjob_id long, headers string")


def test_files_are_replaced_and_the_rest_stays(spark, feeds):
    old = [(1, "x.csv", 1, ["old", None]), (1, "x.csv", 1, ["old", None]), (1, "gone.csv", 7, None), (2, "x.csv", None, ["", "q"]), (2, "x.csv", None, ["", "q"]), (1, "empty.csv", 1, ["left", "over"])]
    area = CuratedArea(spark.createDataFrame(old, STORED), fresh_dir(spark, "area"))
    assert rows(area.rows()) == rows(spark.createDataFrame(old, STORED))
    accepted = spark.createDataFrame([(1, f"{n}.csv", f"f/{n}.csv", "t") for n in ("x", "new", "empty")], FILES)
    lines = text(spark, x=["a,b", "1,", "1,", "2"], new=["a,b", "3,4,5"], empty=["a,b"])
    assert area.refresh(feeds, accepted, lines) == 3
    kept = Counter((r[0], r[1], r[2], tuple(r[3]) if r[3] is not None else None) for r in old[2:5])
    want = kept + Counter([(1, "x.csv", 1, ("1", "")), (1, "x.csv", 2, ("1", "")), (1, "x.csv", 3, ("2", None)), (1, "new.csv", 1, ("3", "4"))])
    assert rows(area.rows()) == want
    # Nothing is read a second time; a file with another tag is replaced whole.
    assert area.refresh(feeds, accepted, text(spark, x=["a,b", "never read"])) == 0
    assert rows(area.rows()) == want
    again = spark.createDataFrame([(1, "x.csv", "f/x.csv", "u"), (1, "new.csv", "f/new.csv", "t")], FILES)
    assert area.refresh(feeds, again, text(spark, x=["a,b", "9,9"])) == 1
    assert [k for k in rows(area.rows()) if k[:2] == (1, "x.csv")] == [(1, "x.csv", 1, ("9", "9"))]


def test_a_refresh_that_stopped_changes_nothing(spark, feeds, monkeypatch):
    area = CuratedArea(spark.createDataFrame([(1, "x.csv", 1, ["old"])], STORED), fresh_dir(spark, "area"))
    accepted = spark.createDataFrame([(1, "x.csv", "f/x.csv", "t")], FILES)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(CommitLog, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            area.refresh(feeds, accepted, text(spark, x=["a", "1"]))
    assert rows(area.rows()) == Counter([(1, "x.csv", 1, ("old",))])
    area.refresh(feeds, accepted, text(spark, x=["a", "1"]))
    assert rows(area.rows()) == Counter([(1, "x.csv", 1, ("1", None))])


def test_given_tables_hold_exactly_the_accepted_records(spark, sf001):
    ready = jobs.ingest_ready_records(spark, sf001).selectExpr("subjob_id", "file_name", "record_no", "map_values(fields)")
    want = rows(ready)
    files = {k[:2] for k in want}
    got = Counter({k: n for k, n in rows(jobs.refresh_curated_records(spark, sf001)).items() if k[:2] in files})
    assert got == want


def test_only_changed_files_are_read(spark, sf001):
    t = Landing.from_parquet(spark, sf001)
    log, asked = CommitLog(spark, fresh_dir(spark, "facts")), []

    def text_of(files):
        asked.append({r["object_key"] for r in files.collect()})
        return t.lines

    part = t.objects.where("crc32(cast(object_key AS binary)) % 3 <> 0")
    refresh_file_facts(t.feeds, part, text_of, log)
    facts = refresh_file_facts(t.feeds, t.objects, text_of, log)
    once = sorted(map(tuple, facts.collect()))
    assert asked[0] and asked[1] and not asked[0] & asked[1]
    assert {r[5] for r in once} == {1, 2}
    headers = {tuple(r)[:2]: r["header"] for r in check_headers(t.feeds, t.objects, t.lines).where("file_name IS NOT NULL").collect()}
    counts = {tuple(r)[:2]: r["row_cnt"] for r in file_row_counts(t.feeds, t.objects, t.lines).collect()}
    assert {r[:2]: r[3] for r in once} == headers and {r[:2]: r[4] for r in once} == counts
    assert sorted(map(tuple, refresh_file_facts(t.feeds, t.objects, text_of, log).collect())) == once and asked[2] == set()
    refresh_file_facts(t.feeds, part, text_of, log)
    assert {tuple(r)[:2] for r in file_facts.stored_facts(log, spark)[1].where("read_in = 2").collect()} == set()
