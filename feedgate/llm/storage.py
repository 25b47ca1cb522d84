"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedgate.session import fresh_dir


def saved(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once as Parquet under the shared work folder and read back.

    Cuts the lineage: a lost executor costs only the tasks that read this table,
    never the steps that made it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, kind)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
