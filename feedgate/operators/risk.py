"""Failure risk of a feed's next validation run, learnt from its audit history.

Each feed's outcome per batch date is the outcome of its latest run for that
date.  The risk score is the failure rate over the feed's dates, weighting a
date by ``decay`` to the power of how many dates ago it was, so recent
outcomes count most.  To tell how well the score predicts, it is also
computed without the feed's latest date and compared with that date's actual
outcome (a held-out check per feed).  Everything is a window and an
aggregation per feed over one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.operators.history import run_outcome_summary

DECAY = 0.8
THRESHOLD = 0.5


def failure_risk_model(clean: DataFrame, decay: float = DECAY, threshold: float = THRESHOLD) -> DataFrame:
    """Per feed: its risk score, the prediction, and the held-out check on its latest date.

    Columns: subjob_id, dates (batch dates seen), fail_rate (unweighted),
    risk_score, predicted_fail (risk_score >= threshold), holdout_score (the
    score from all but the latest date; null with a single date),
    latest_failed (the outcome of the latest date) and holdout_correct.
    """
    runs = run_outcome_summary(clean)
    newest_first = Window.partitionBy("subjob_id", "batch_rundate").orderBy(F.desc("job_runid"))
    per_date = (
        runs.withColumn("r", F.row_number().over(newest_first))
        .where("r = 1")
        .select("subjob_id", "batch_rundate", F.col("failed").cast("double").alias("failed"))
    )
    ago = Window.partitionBy("subjob_id").orderBy(F.desc("batch_rundate"))
    dated = per_date.withColumn("ago", F.row_number().over(ago) - 1)
    weight = F.pow(F.lit(decay), F.col("ago"))
    prior_weight = F.when(F.col("ago") >= 1, F.pow(F.lit(decay), F.col("ago") - 1))
    scored = dated.groupBy("subjob_id").agg(
        F.count(F.lit(1)).alias("dates"),
        F.avg("failed").alias("fail_rate"),
        (F.sum(weight * F.col("failed")) / F.sum(weight)).alias("risk_score"),
        (F.sum(prior_weight * F.col("failed")) / F.sum(prior_weight)).alias("holdout_score"),
        F.max(F.when(F.col("ago") == 0, F.col("failed") == 1)).alias("latest_failed"),
    )
    return scored.select(
        "subjob_id",
        "dates",
        "fail_rate",
        "risk_score",
        (F.col("risk_score") >= threshold).alias("predicted_fail"),
        "holdout_score",
        "latest_failed",
        ((F.col("holdout_score") >= threshold) == F.col("latest_failed")).alias("holdout_correct"),
    )
