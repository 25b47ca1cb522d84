"""Content checks and reports compared with plain-Python models over the test tables."""

from __future__ import annotations

from collections import Counter

import pytest

from feedgate.plans import jobs

from brute import Model
from conftest import rows_of_spark

CASES = {
    "check_headers": jobs.check_headers,
    "header_variants": jobs.header_variants,
    "duplicate_records": jobs.duplicate_records,
    "ragged_records": jobs.ragged_records,
    "record_volume_by_feed": jobs.record_volume_by_feed,
    "record_count_outliers": jobs.record_count_outliers,
}


@pytest.fixture(scope="module")
def models(spark, sf01, odd):
    return {"sf01": Model(spark, sf01), "odd": Model(spark, odd)}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_matches_model(spark, request, models, name, tables):
    base = request.getfixturevalue(tables)
    got = rows_of_spark(CASES[name](spark, base))
    want = Counter({tuple(k): v for k, v in getattr(models[tables], name)().items()})
    want = Counter({tuple(round(x, 9) if isinstance(x, float) else x for x in k): v for k, v in want.items()})
    assert got == want, (list((want - got).items())[:5], list((got - want).items())[:5])


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_reconcile_counts_matches_model(spark, request, models, tables):
    from brute import reconcile_counts

    base = request.getfixturevalue(tables)
    got = rows_of_spark(jobs.reconcile_counts(spark, base))
    assert got == reconcile_counts(models[tables], spark, base)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_estimates_stay_within_bounds(spark, request, tables):
    base = request.getfixturevalue(tables)
    recs = jobs.csv_scan(spark, base).collect()
    exact = {}
    for r in recs:
        exact.setdefault(r["subjob_id"], set()).add(tuple(r["fields"]))
    for row in jobs.approx_distinct_records_per_feed(spark, base).collect():
        truth = len(exact[row["subjob_id"]])
        assert abs(row["distinct_est"] - truth) <= 0.1 * truth
    counts = {}
    for r in jobs.file_row_counts(spark, base).collect():
        counts.setdefault(r["subjob_id"], []).append(r["row_cnt"])
    for row in jobs.approx_records_per_file_quantiles(spark, base).collect():
        values = sorted(counts[row["subjob_id"]])
        n = len(values)
        slack = max(1, int(0.01 * n))
        assert row["files"] == n
        for q, got in ((0.5, row["p50"]), (0.95, row["p95"])):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i - q * n) for i in ranks) <= slack + 1


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_duplicate_deliveries_match_model(spark, request, models, tables):
    from brute import duplicate_deliveries

    base = request.getfixturevalue(tables)
    assert rows_of_spark(jobs.duplicate_deliveries(spark, base)) == duplicate_deliveries(models[tables])


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_ingest_ready_records_bind_fields_of_accepted_files(spark, request, models, tables):
    base = request.getfixturevalue(tables)
    model = models[tables]
    findings = jobs.validate_feeds(spark, base).collect()
    failed_feeds = set()
    verdict = {}
    for f in findings:
        verdict.setdefault((f["subjob_id"], f["rule_id"]), []).append(f["passed"])
    failed_feeds = {sid for (sid, _), passes in verdict.items() if not any(passes)}
    bad_files = {(f["subjob_id"], f["file_name"]) for f in findings if not f["passed"] and f["file_name"] is not None}
    want = Counter()
    for key in model.data:
        if key[0] in failed_feeds or key in bad_files:
            continue
        names = model.feeds[key[0]]["headers"].split("|")
        for no, fields in enumerate(model.records(key), start=1):
            bound = {}
            for i, n in enumerate(names):
                if n not in bound:
                    bound[n] = fields[i] if i < len(fields) else None
            want[(key[0], key[1], no, tuple(sorted(bound.items())))] += 1
    assert rows_of_spark(jobs.ingest_ready_records(spark, base)) == want
