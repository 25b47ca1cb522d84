"""Records of files longer than one scan block, and what is read and shuffled to get them."""

from __future__ import annotations

from feedgate.operators import analysis, records
from feedgate.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _long_file(block: int) -> dict[int, str]:
    """Made-up lines: a header, then records, one of which is open where a block ends."""
    lines = {1: "a,b"} | {n: f"{n},x" for n in range(2, 2 * block + 10)}
    return lines | {block - 1: f'{block - 1},"open', block: "still, open", block + 1: 'closed"', 2 * block + 3: ""}


def test_records_across_blocks_come_from_lines_scanned_once(spark):
    block = records.BLOCK
    lines = _long_file(block)
    text = spark.createDataFrame(
        [(1, "long", n, line) for n, line in lines.items()] + [(2, "short", 2, "1,2\r"), (2, "short", 3, '"')],
        "subjob_id long, file_name string, line_no long, line string",
    )
    found = records.records(text)
    want = [(1, "long", [str(n), "x"]) for n in range(2, block - 1)]
    want.append((1, "long", [str(block - 1), "open\nstill, open\nclosed"]))
    want += [(1, "long", [str(n), "x"]) for n in range(block + 2, 2 * block + 10) if n != 2 * block + 3]
    numbered = {(feed, name, no, tuple(fields)) for no, (feed, name, fields) in enumerate(want, 1)}
    assert {(r[0], r[1], r[2], tuple(r[3])) for r in found.collect()} == numbered | {(2, "short", 1, ("1", "2")), (2, "short", 2, ("",))}
    # The scan's windows run once, not again for each part of the result.
    assert "Window" not in _plan(found)


def test_known_blocks_place_lines_in_their_records_in_one_scan(spark, monkeypatch):
    """Made-up text, with a missing line, a line that comes twice, an empty file and an unclosed quote."""
    rows = [(1, "long", n, line) for n, line in _long_file(records.BLOCK).items()]
    rows += [(1, "odd", 2, "1"), (1, "odd", 3, None), (1, "odd", 4, "2"), (1, "odd", 4, "2"), (1, "odd", 5, '"3'), (1, "odd", 6, None), (1, "odd", 7, " ")]
    rows += [(2, "long", 1, "a"), (2, "empty", 1, "a"), (2, "blank", 2, "")]
    text = spark.createDataFrame(rows, "subjob_id long, file_name string, line_no long, line string")

    def found(*blocks) -> list:
        return sorted((r[0], r[1], r[2], tuple(r[3])) for r in records.records(text, *blocks).collect())

    want, blocks = found(), records.record_blocks(text)
    kept = []
    monkeypatch.setattr(records, "written", lambda df, kind, write=records.written: kept.append(kind) or write(df, kind))
    assert found(blocks) == want
    assert "scanned-lines" not in kept


def test_ingestion_sums_up_blocks_once_for_validation_and_records(spark, sf001, monkeypatch):
    calls = []
    sum_up = records._block_starts
    monkeypatch.setattr(records, "_block_starts", lambda body: calls.append(1) or sum_up(body))
    assert jobs.ingest_ready_records(spark, sf001).count() > 0
    assert len(calls) == 1


def test_ingested_records_are_shuffled_without_their_column_names(spark):
    feeds = spark.createDataFrame([(1, "a|b|a|c")], "subjob_id long, headers string")
    accepted = spark.createDataFrame([("f/x", 1, "x")], "object_key string, subjob_id long, file_name string")
    lines = spark.createDataFrame([("f/x", 1, "a,b,a,c"), ("f/x", 2, "1,2,3")], "object_key string, line_no long, line string")
    ready = analysis.ingest_ready_records(feeds, accepted, lines)
    assert [(r[0], r[1], r[2], r[3]) for r in ready.collect()] == [(1, "x", 1, {"a": "1", "b": "2", "c": None})]
    plan = _plan(ready)
    assert plan.index("map_from_arrays") < plan.index("REBALANCE")
