"""Ranks over ranges of values, against ranks of plain Python lists."""

import pytest

from qualimetry.operators.ranking import dense_ranks


@pytest.fixture
def many_ranges(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_ranks_across_ranges(spark, many_ranges):
    rows = [(g, i, None if i % 50 == 7 else (i * i) % 83 - 5) for g in ("a", "b", None) for i in range(200 if g == "a" else 9)]
    got = dense_ranks(spark.createDataFrame(rows, "g string, i int, v bigint"), ["g"], "v").collect()
    assert len(got) == len(rows)
    for r in got:
        values = [v for g, _, v in rows if g == r.g and v is not None]
        above = [v for v in values if r.v is None or v >= r.v]
        assert r["rank"] == len(set(above)) + (r.v is None), r
        assert (r.running, r.total) == (sum(above), sum(values)), r


def test_ranks_without_groups_or_rows(spark, many_ranges):
    got = dense_ranks(spark.range(100).selectExpr("id div 2 as v"), [], "v").collect()
    assert {(r.v, r["rank"]) for r in got} == {(v, 50 - v) for v in range(50)}
    assert dense_ranks(spark.range(0), [], "id").count() == 0
