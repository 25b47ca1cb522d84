"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small data: AQE on, UI off, UTC clock."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("feedgate")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every job that writes intermediate tables, checkpoints or stream progress
    places them under this folder, which on a cluster must be shared storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        # A folder given to SparkContext.setCheckpointDir counts as well.
        chosen = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = chosen.get() if chosen.isDefined() else None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs "
            "that write intermediate tables"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused sub-folder of the work folder for one run's output."""
    return f"{work_dir(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, kind: str, base: str) -> str:
    """The sub-folder of the work folder that every run of one job over the tables of ``base`` shares."""
    return f"{work_dir(spark)}/{kind}-{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:12]}"


def written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` computed once, kept in a new sub-folder of the work folder and read back."""
    path = fresh_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
