"""Commit-per-change table: visibility, part replacement and old versions."""

from pyspark.sql import functions as F

from qualimetry.sources.snapshot_table import SnapshotTable


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_uncommitted_data_is_invisible(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"))
    assert table.snapshot() is None
    table.overwrite(spark.createDataFrame([(1, "a")], "k int, v string"), label="first")
    # Data written without a commit (as by a job stopped before committing) is not read.
    spark.createDataFrame([(9, "z")], "k int, v string").write.parquet(str(tmp_path / "t" / "data" / "stray"))
    assert _rows(table.read()) == [(1, "a")]
    assert table.snapshot().label == "first"


def test_replace_parts_keeps_other_parts_and_old_versions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "p"), partitioned=True)
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "k int, g string")
    table.overwrite(df, F.col("g"))
    before = table.snapshot()
    table.replace_parts(spark.createDataFrame([(20, "y")], "k int, g string"), F.col("g"), ["y"])
    assert _rows(table.read()) == [(1, "x"), (3, None), (20, "y")]
    assert _rows(table.read(before)) == [(1, "x"), (2, "y"), (3, None)]
    table.replace_parts(spark.createDataFrame([], "k int, g string"), F.col("g"), [None])
    assert _rows(table.read()) == [(1, "x"), (20, "y")]


def test_append_adds_rows(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "a"))
    table.append(spark.createDataFrame([(1,)], "k int"), label="0")
    table.append(spark.createDataFrame([(2,), (2,)], "k int"), label="1")
    assert _rows(table.read()) == [(1,), (2,), (2,)]
    assert table.snapshot().label == "1"
