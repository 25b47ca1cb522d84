"""The rule suite: each feed's active rules applied in order, stopping at the first failure.

The rule table decides, per feed, which of the five checks run and in which
order.  Rather than looping over rules on the driver, every check is evaluated
for every feed at once and the results are tagged with the rule that asked for
them.  A window over each feed's few rule verdicts then marks the rules that
are *reached* -- every earlier rule passed -- and a semi-join keeps only their
findings.  The cost is one pass of each check, independent of the number of
feeds or rules.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate import codes
from feedgate.operators.findings import check_findings
from feedgate.session import written

FINDING_COLUMNS = (
    "subjob_id",
    "rule_id",
    "validation_rule",
    "file_name",
    "passed",
    "reason",
    "source_cnt",
    "target_cnt",
)

# Verdict policies for content rules: a rule with several per-file findings
# passes when any of them passed, or only when all of them passed.
ANY = "any"
ALL = "all"


def active_rules(feeds: DataFrame, rules: DataFrame) -> DataFrame:
    """Each configured feed's rules whose flag is exactly ``y``, with their 1-based order.

    Columns: subjob_id, rule_id, validation_rule, position.
    """
    order = Window.partitionBy("subjob_id").orderBy("rule_id")
    return (
        rules.where(F.col("active_flag") == F.lit(codes.ACTIVE_FLAG))
        .join(feeds.select("subjob_id"), "subjob_id", "left_semi")
        .select(
            "subjob_id",
            "rule_id",
            "validation_rule",
            F.row_number().over(order).cast("bigint").alias("position"),
        )
    )


def rule_findings(
    feeds: DataFrame,
    rules: DataFrame,
    objects: DataFrame,
    lines: DataFrame,
    as_of: _dt.date = codes.DEFAULT_AS_OF,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Findings of every active known rule, each tagged with its rule id.

    No rule sees data files that an earlier ``check_data_file`` rule of the same
    feed rejected by name: those files are quarantined first.
    """
    active = active_rules(feeds, rules).where(F.col("validation_rule").isin(*codes.KNOWN_RULES))
    first_data_rule = (
        active.where(F.col("validation_rule") == codes.RULE_DATA)
        .groupBy("subjob_id")
        .agg(F.min("rule_id").alias("data_rule_id"))
    )
    asked = active.select("subjob_id", "validation_rule", "rule_id").join(first_data_rule, "subjob_id", "left")
    hidden = F.col("rejected") & F.coalesce(F.col("data_rule_id") < F.col("rule_id"), F.lit(False))
    return (
        check_findings(feeds, objects, lines, as_of, blocks)
        .join(asked, ["subjob_id", "validation_rule"])
        .where(~hidden)
        .select(*FINDING_COLUMNS)
    )


def verdicts(findings: DataFrame, policy: str = ANY) -> DataFrame:
    """One verdict per (feed, rule): passed, counts, and whether validation stops there.

    Under ``ANY`` a rule passes when at least one finding passed.  Under
    ``ALL`` a content rule passes only when every finding passed; the other
    rules keep the ``ANY`` verdict, decided by their feed-level finding.
    """
    any_ok = F.max(F.col("passed").cast("int")) == 1
    all_ok = F.min(F.col("passed").cast("int")) == 1
    agg = findings.groupBy("subjob_id", "rule_id", "validation_rule").agg(
        any_ok.alias("any_ok"),
        all_ok.alias("all_ok"),
        F.count(F.lit(1)).alias("findings"),
        F.count_if(F.col("passed")).alias("passes"),
        F.count_if(~F.col("passed")).alias("fails"),
    )
    if policy == ALL:
        passed = F.when(F.col("validation_rule").isin(*codes.CONTENT_RULES), F.col("all_ok")).otherwise(F.col("any_ok"))
    elif policy == ANY:
        passed = F.col("any_ok")
    else:
        raise ValueError(f"unknown verdict policy {policy!r}")
    earlier = (
        Window.partitionBy("subjob_id").orderBy("rule_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        agg.withColumn("passed", passed)
        .withColumn("failed_before", F.max((~F.col("passed")).cast("int")).over(earlier))
        .withColumn("reached", F.coalesce(F.col("failed_before") == 0, F.lit(True)))
        .select(
            "subjob_id",
            "rule_id",
            "validation_rule",
            "passed",
            "findings",
            "passes",
            "fails",
            "reached",
        )
    )


def validate_feeds(
    feeds: DataFrame,
    rules: DataFrame,
    objects: DataFrame,
    lines: DataFrame,
    as_of: _dt.date = codes.DEFAULT_AS_OF,
    policy: str = ANY,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Findings of each feed's active rules, up to and including its first failed rule.

    ``blocks``: the ``record_blocks`` of all data files, if they are known.
    """
    # Written once: both the verdicts and the result are made of them.
    findings = written(rule_findings(feeds, rules, objects, lines, as_of, blocks), "rule-findings")
    reached = verdicts(findings, policy).where("reached").select("subjob_id", "rule_id")
    return findings.join(reached, ["subjob_id", "rule_id"], "left_semi").select(*FINDING_COLUMNS)


def rule_verdicts(findings: DataFrame, policy: str = ANY) -> DataFrame:
    """One verdict per feed and reached rule of ``validate_feeds`` output.

    Columns: subjob_id, rule_id, validation_rule, passed, findings, passes,
    fails, stops (the rule failed, so it is the feed's last).
    """
    return verdicts(findings, policy).select(
        "subjob_id",
        "rule_id",
        "validation_rule",
        "passed",
        "findings",
        "passes",
        "fails",
        (~F.col("passed")).alias("stops"),
    )


def first_failed_rule(feeds: DataFrame, findings: DataFrame, policy: str = ANY) -> DataFrame:
    """Per feed: the rule where validation stops (null if none) and how many rules ran."""
    per_feed = rule_verdicts(findings, policy).groupBy("subjob_id").agg(
        F.min(F.when(F.col("stops"), F.struct("rule_id", "validation_rule"))).alias("stop"),
        F.count(F.lit(1)).alias("rules_reached"),
    )
    return feeds.select("subjob_id").join(per_feed, "subjob_id", "left").select(
        "subjob_id",
        F.col("stop.rule_id").alias("stop_rule_id"),
        F.col("stop.validation_rule").alias("stop_rule"),
        F.coalesce(F.col("rules_reached"), F.lit(0)).cast("bigint").alias("rules_reached"),
        F.col("stop").isNull().alias("passed_all"),
    )
