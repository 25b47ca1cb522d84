"""Catalog tables: absent ones, profiles, and quarantine moves carried out on disk."""

import pytest

from feedgate.plans import jobs
from feedgate.sources.catalog import profile_table


def test_an_absent_optional_table_has_the_expected_schema(spark, tmp_path):
    schema = spark.createDataFrame([], "id long, tags array<string>").schema
    got = jobs.catalog_scan(spark, str(tmp_path), "tags_of_files", optional=True, schema=schema)
    assert got.schema == schema and got.count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.catalog_scan(spark, str(tmp_path), "tags_of_files")


def test_a_profile_names_every_column_with_the_row_count(spark):
    spark.range(3).selectExpr("id", "cast(id AS string) AS `a name`", "array(id) AS list").createOrReplaceTempView("profiled")
    got = sorted(map(tuple, profile_table(spark, "profiled").collect()))
    assert [r[:4] + r[5:] for r in got] == [
        ("profiled", 1, "id", "bigint", 3), ("profiled", 2, "a name", "string", 3), ("profiled", 3, "list", "array<bigint>", 3)
    ]
    assert profile_table(spark, "never_made").count() == 0


def test_rejected_files_are_moved_on_disk(spark, sf001, tmp_path):
    planned = {r["source_key"]: r["dest_key"] for r in jobs.quarantine_moves(spark, sf001).collect()}
    for key in [*planned, "stays/here.csv"]:
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_text(key)
    jobs.quarantine_moves(spark, sf001, landing_root=str(tmp_path))
    left = {str(p.relative_to(tmp_path)): p.read_text() for p in tmp_path.rglob("*") if p.is_file()}
    assert planned and left == {dest: key for key, dest in planned.items()} | {"stays/here.csv": "stays/here.csv"}
