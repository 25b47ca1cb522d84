"""Catalog tables: load a named table whole, tolerating an absent optional one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def catalog_scan(
    spark: SparkSession,
    name: str,
    optional: bool = False,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Every row of catalog table (or view) ``name``, columns and types unchanged.

    An ``optional`` table that does not exist reads as zero rows with ``schema``;
    a required one that does not exist raises Spark's own analysis error.
    """
    if spark.catalog.tableExists(name):
        return spark.table(name)
    if not optional:
        return spark.table(name)
    if schema is None:
        raise ValueError("an optional table needs the schema to use when it is absent")
    return spark.createDataFrame([], schema)


def optional_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table read with ``schema``, or zero rows when it does not exist."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
        T.StructField("row_cnt", T.LongType()),
    ]
)


def profile_table(spark: SparkSession, name: str, path: str | None = None) -> DataFrame:
    """One row per column of a table: position, name, DDL type, nullability and row count.

    The table is the catalog table ``name``, or the Parquet table at ``path``
    when one is given.  A table that does not exist yields no rows.  The row
    count is one aggregate over the table; the column list comes from its
    schema and is attached to that single row, so nothing is collected.
    """
    if path is not None:
        if not _exists(spark, path):
            return spark.createDataFrame([], PROFILE_SCHEMA)
        table = spark.read.parquet(path)
    elif spark.catalog.tableExists(name):
        table = spark.table(name)
    else:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    columns = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("bigint").alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(field.nullable).alias("nullable"),
            )
            for i, field in enumerate(table.schema.fields)
        ]
    )
    return (
        table.agg(F.count(F.lit(1)).alias("row_cnt"))
        .select(F.explode(columns).alias("c"), "row_cnt")
        .select(
            F.lit(name).alias("table_name"),
            "c.position",
            "c.column_name",
            "c.data_type",
            "c.nullable",
            "row_cnt",
        )
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
