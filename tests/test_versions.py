"""Table versions: only files with changed rows are written anew."""

import pytest
from pyspark.sql import functions as F

from newsloom.operators import changes
from newsloom.sources import versions


@pytest.fixture
def table(spark, tmp_path):
    spark.range(1000).withColumn("text", F.lit("old")).repartitionByRange(10, "id") \
        .write.parquet(str(tmp_path / "a table"))
    stored = spark.read.parquet(str(tmp_path / "a table"))
    versions.adopt(spark, stored, str(tmp_path / "versions"))
    return stored, str(tmp_path / "versions")


def test_a_change_leaves_other_files_untouched(spark, table):
    stored, path = table
    before = set(versions.manifest(spark, path))
    wanted = spark.createDataFrame([(i, "new") for i in (3, 5, 700, -1)], "id long, text string")
    number = versions.change(spark, path, stored.schema, "id", wanted,
                             lambda rows: changes.apply_updates(rows, wanted, "id", ["text"]))
    after = set(versions.manifest(spark, path))
    assert number == 1 and len(before) == 10 and len(before - after) == 2
    now = {r.id: r.text for r in versions.read(spark, path, stored.schema).collect()}
    assert now == {i: "new" if i in (3, 5, 700) else "old" for i in range(1000)}
    assert versions.read(spark, path, stored.schema, 0).filter("text = 'new'").count() == 0
    assert stored.count() == 1000


def test_a_change_of_unknown_rows_makes_no_version(spark, table):
    stored, path = table
    nothing = spark.createDataFrame([(-5,)], "id long")
    assert versions.change(spark, path, stored.schema, "id", nothing, lambda rows: rows) == 0


def test_all_rows_can_go(spark, table):
    stored, path = table
    versions.change(spark, path, stored.schema, "id", stored.select("id"), lambda rows: rows.filter("id < 0"))
    assert versions.read(spark, path, stored.schema).count() == 0


def test_contradicting_changes_are_refused(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, text string")
    twice = spark.createDataFrame([(1, "x"), (1, "x")], rows.schema)
    assert sorted(map(tuple, changes.apply_updates(rows, twice, "id", ["text"]).collect())) == [(1, "x"), (2, "b")]
    with pytest.raises(Exception, match="several changes for one key: 1"):
        changes.apply_updates(rows, spark.createDataFrame([(1, "x"), (1, "y")], rows.schema), "id", ["text"]).collect()
