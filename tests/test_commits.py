"""Claims made at the same time never share a run id."""

from concurrent.futures import ThreadPoolExecutor

from feedgate.operators.runs import claim_run_ids, next_run_id
from feedgate.plans import jobs
from feedgate.session import fresh_dir
from feedgate.sources.commits import CommitLog
from feedgate.sources.tables import Landing


def test_every_number_is_committed_once(spark):
    path = fresh_dir(spark, "log")
    log = CommitLog(spark, path)
    assert log.latest() == (0, None) and log.entries() == []
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda i: CommitLog(spark, path).commit(1 + i % 5, f"folder {i}"), range(40)))
    assert sum(won) == 5
    assert sorted(log.entries()) == sorted(f"folder {i}" for i in range(40) if won[i])
    assert log.latest()[0] == 5


def test_concurrent_callers_get_following_ids(spark, sf001):
    t = Landing.from_parquet(spark, sf001)
    first = {r["subjob_id"]: (r["run_date"], r["next_runid"]) for r in next_run_id(t.feeds, t.history).collect()}
    got = {}
    for r in jobs.claim_run_ids(spark, sf001, 3).collect():
        assert r["run_date"] == first[r["subjob_id"]][0]
        got.setdefault(r["subjob_id"], {})[r["job_runid"]] = r["caller"]
    assert {k: sorted(v) for k, v in got.items()} == {k: [n, n + 1, n + 2] for k, (_, n) in first.items()}
    assert all(sorted(v.values()) == [1, 2, 3] for v in got.values())


def test_a_claim_outlasts_its_run_and_other_dates(spark):
    feeds = "subjob_id long, batch_rundate date"
    history = spark.createDataFrame([("1", "2024-05-01", "9")], "subjob_id string, batch_rundate string, job_runid string")
    claims = CommitLog(spark, fresh_dir(spark, "claims"))
    ids = []
    for day in ("2024-05-01", "2024-05-02", "2024-05-01"):
        rows = spark.createDataFrame([(1, day)], "subjob_id long, day string").selectExpr("subjob_id", "cast(day as date) batch_rundate")
        assert rows.schema.simpleString() == spark.createDataFrame([], feeds).schema.simpleString()
        ids += [r["next_runid"] for r in claim_run_ids(rows, history, claims).collect()]
    assert ids == [10, 1, 11]
