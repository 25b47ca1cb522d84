"""The audit-history reports stated as plain SQL over the raw ``audit_results`` table.

Each constant is one standalone statement (ANSI SQL as DuckDB runs it) that
says what the matching function of :mod:`feedgate.operators.history` or
:mod:`feedgate.operators.runs` returns.  The tests run both and compare; the
statements document the semantics in a form any SQL engine can check.
"""

from __future__ import annotations

# Cleaned audit rows: integer ids, ISO dates, counts as integers, no repeats.
_CLEAN = r"""
clean AS (
    SELECT DISTINCT
        CAST(rule_id AS BIGINT) AS rule_id,
        CAST(subjob_id AS BIGINT) AS subjob_id,
        CAST(batch_rundate AS DATE) AS batch_rundate,
        CAST(job_runid AS BIGINT) AS job_runid,
        validation_rule,
        validation_result,
        CASE WHEN regexp_matches(source_cnt, '^[+-]?[0-9]+$') THEN TRY_CAST(source_cnt AS BIGINT) END AS source_cnt,
        CASE WHEN regexp_matches(target_cnt, '^[+-]?[0-9]+$') THEN TRY_CAST(target_cnt AS BIGINT) END AS target_cnt,
        comments,
        CAST(batchdate AS DATE) AS batchdate
    FROM audit_results
    WHERE regexp_matches(rule_id, '^[+-]?[0-9]+$') AND TRY_CAST(rule_id AS BIGINT) IS NOT NULL
      AND regexp_matches(subjob_id, '^[+-]?[0-9]+$') AND TRY_CAST(subjob_id AS BIGINT) IS NOT NULL
      AND regexp_matches(job_runid, '^[+-]?[0-9]+$') AND TRY_CAST(job_runid AS BIGINT) IS NOT NULL
      AND regexp_matches(batch_rundate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(batch_rundate AS DATE) IS NOT NULL
      AND regexp_matches(batchdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(batchdate AS DATE) IS NOT NULL
)"""

# One row per run with its outcome.
_RUNS = r"""
runs AS (
    SELECT subjob_id, batch_rundate, job_runid,
        count(*) AS findings,
        count(*) FILTER (WHERE validation_result = 'Fail') AS fails,
        count(*) FILTER (WHERE validation_result = 'Fail') > 0 AS failed,
        max(rule_id) FILTER (WHERE validation_result = 'Fail') AS stop_rule_id,
        min(batchdate) AS written_on
    FROM clean
    GROUP BY subjob_id, batch_rundate, job_runid
)"""

AUDIT_HISTORY_CLEAN = f"WITH {_CLEAN} SELECT * FROM clean"

LATEST_RUN_FINDINGS = f"""
WITH {_CLEAN},
latest AS (SELECT subjob_id, batch_rundate, max(job_runid) AS job_runid FROM clean GROUP BY subjob_id, batch_rundate)
SELECT c.* FROM clean c
JOIN latest l ON c.subjob_id = l.subjob_id AND c.batch_rundate = l.batch_rundate AND c.job_runid = l.job_runid
"""

RUN_OUTCOME_SUMMARY = f"WITH {_CLEAN}, {_RUNS} SELECT * FROM runs"

BACKFILL_RUNS = f"""
WITH {_CLEAN}
SELECT subjob_id, batch_rundate, job_runid, max(batchdate) AS batchdate,
    CAST(date_diff('day', batch_rundate, max(batchdate)) AS INTEGER) AS days_late
FROM clean
GROUP BY subjob_id, batch_rundate, job_runid
HAVING bool_or(batchdate <> batch_rundate)
"""

DAILY_VALIDATION_TREND = f"""
WITH {_CLEAN}, {_RUNS}
SELECT batch_rundate,
    count(*) AS runs,
    count(*) FILTER (WHERE failed) AS failed_runs,
    count(DISTINCT subjob_id) AS feeds,
    count(*) FILTER (WHERE job_runid > 1) AS reruns
FROM runs
GROUP BY batch_rundate
"""

CONSECUTIVE_FAILURES = f"""
WITH {_CLEAN}, {_RUNS},
latest AS (
    SELECT r.subjob_id, r.batch_rundate, r.failed,
        row_number() OVER (PARTITION BY r.subjob_id ORDER BY r.batch_rundate) AS pos
    FROM runs r
    WHERE r.job_runid = (SELECT max(job_runid) FROM runs x
                         WHERE x.subjob_id = r.subjob_id AND x.batch_rundate = r.batch_rundate)
),
islands AS (
    SELECT subjob_id, batch_rundate,
        pos - row_number() OVER (PARTITION BY subjob_id ORDER BY batch_rundate) AS island
    FROM latest WHERE failed
),
streaks AS (
    SELECT subjob_id, count(*) AS longest, min(batch_rundate) AS streak_start, max(batch_rundate) AS streak_end
    FROM islands GROUP BY subjob_id, island
)
SELECT subjob_id, longest, streak_start, streak_end FROM (
    SELECT *, row_number() OVER (PARTITION BY subjob_id ORDER BY longest DESC, streak_start) AS pick FROM streaks
) WHERE pick = 1
"""

ORPHAN_AUDIT_FEEDS = f"""
WITH {_CLEAN}
SELECT subjob_id, count(*) AS rows, max(batch_rundate) AS last_batch_rundate
FROM clean
WHERE subjob_id NOT IN (SELECT subjob_id FROM feed_config)
GROUP BY subjob_id
"""

AUDIT_RUNID_GAPS = f"""
WITH {_CLEAN},
ids AS (SELECT DISTINCT subjob_id, batch_rundate, job_runid FROM clean),
tops AS (SELECT subjob_id, batch_rundate, max(job_runid) AS max_runid FROM ids GROUP BY subjob_id, batch_rundate),
expected AS (
    SELECT subjob_id, batch_rundate, max_runid, unnest(generate_series(1, max_runid)) AS missing_runid FROM tops
)
SELECT e.subjob_id, e.batch_rundate, e.missing_runid, e.max_runid
FROM expected e
WHERE NOT EXISTS (
    SELECT 1 FROM ids i
    WHERE i.subjob_id = e.subjob_id AND i.batch_rundate = e.batch_rundate AND i.job_runid = e.missing_runid
)
"""

AUDIT_FAILURE_RATES = f"""
WITH {_CLEAN},
rule_runs AS (
    SELECT subjob_id, validation_rule, batch_rundate, job_runid, bool_or(validation_result = 'Fail') AS failed
    FROM clean GROUP BY subjob_id, validation_rule, batch_rundate, job_runid
)
SELECT subjob_id, validation_rule,
    count(*) AS runs,
    count(*) FILTER (WHERE failed) AS failed_runs,
    CAST(count(*) FILTER (WHERE failed) AS DOUBLE) / count(*) AS fail_share
FROM rule_runs
GROUP BY subjob_id, validation_rule
"""

JOB_STATUS_BOARD = f"""
WITH {_CLEAN},
dates AS (
    SELECT subjob_id, batch_rundate, max(job_runid) AS last_runid, count(DISTINCT job_runid) AS runs
    FROM clean GROUP BY subjob_id, batch_rundate
)
SELECT d.subjob_id, d.batch_rundate, d.last_runid, d.runs,
    CASE WHEN bool_or(c.validation_result = 'Fail') THEN 'Fail' ELSE 'Pass' END AS last_result,
    min(c.rule_id) FILTER (WHERE c.validation_result = 'Fail') AS failed_rule_id,
    max(c.batchdate) AS last_written
FROM dates d
JOIN clean c ON c.subjob_id = d.subjob_id AND c.batch_rundate = d.batch_rundate AND c.job_runid = d.last_runid
GROUP BY d.subjob_id, d.batch_rundate, d.last_runid, d.runs
"""

AUDIT_PARTITION_CATALOG = r"""
SELECT batchdate,
    count(*) AS rows,
    count(*) FILTER (WHERE rule_id = 'rule_id') AS header_rows,
    count(DISTINCT subjob_id) FILTER (WHERE rule_id IS DISTINCT FROM 'rule_id') AS feeds,
    min(batch_rundate) FILTER (WHERE rule_id IS DISTINCT FROM 'rule_id') AS min_batch_rundate,
    max(batch_rundate) FILTER (WHERE rule_id IS DISTINCT FROM 'rule_id') AS max_batch_rundate
FROM audit_results
GROUP BY batchdate
"""

# Run ids: the next id per feed for its run date (the batch date, else 2024-12-31).
NEXT_RUN_ID = r"""
WITH feeds AS (
    SELECT subjob_id, coalesce(batch_rundate, DATE '2024-12-31') AS run_date FROM feed_config
),
hist AS (
    SELECT CAST(trim(subjob_id) AS BIGINT) AS subjob_id, batch_rundate AS run_text,
        max(CAST(trim(job_runid) AS BIGINT)) AS last_runid
    FROM audit_results
    WHERE regexp_matches(subjob_id, '^\s*[+-]?[0-9]+\s*$') AND regexp_matches(job_runid, '^\s*[+-]?[0-9]+\s*$')
    GROUP BY 1, 2
)
SELECT f.subjob_id, f.run_date, coalesce(h.last_runid, 0) + 1 AS next_runid
FROM feeds f
LEFT JOIN hist h ON h.subjob_id = f.subjob_id AND h.run_text = strftime(f.run_date, '%Y-%m-%d')
"""

BACKFILL_RUN_IDS = f"""
WITH nxt AS ({NEXT_RUN_ID})
SELECT subjob_id, CAST(r.round AS INTEGER) AS round, run_date, next_runid + r.round - 1 AS job_runid
FROM nxt, (SELECT unnest(generate_series(1, 3)) AS round) r
"""
