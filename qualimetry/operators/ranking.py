"""Order statistics and ranks that stay distributed on skewed groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualimetry.operators.joins import join_null_safe
from qualimetry.plans.storage import shared_dir


def exact_median_by(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of an integer-like column per group (mean of the two middle values when even).

    Rows are first reduced to (group, value, count), which is bounded by the
    number of distinct values rather than by group size, so a group holding a
    large share of all rows is never gathered into one task. Cumulative counts
    over that small table locate the middle ranks.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__k"))
    w = Window.partitionBy(*keys).orderBy(value)
    ranked = counts.select(
        *keys, value, "__k",
        F.sum("__k").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__upto"),
        F.sum("__k").over(Window.partitionBy(*keys)).alias("__n"),
    )
    lo_rank = F.floor((F.col("__n") + 1) / 2)
    hi_rank = F.floor(F.col("__n") / 2) + 1

    def hit(r):
        return (F.col("__upto") - F.col("__k") < r) & (F.col("__upto") >= r)

    return ranked.groupBy(*keys).agg(
        (
            (F.max(F.when(hit(lo_rank), F.col(value))) + F.max(F.when(hit(hi_rank), F.col(value)))) / 2.0
        ).alias(out)
    )


def exact_quantiles_by(
    df: DataFrame, keys: list[str], value: str, fractions: dict[str, float], weight: str | None = None
) -> DataFrame:
    """Per group: ``n`` and, for each name -> q, the value at rank ceil(q * n) of the sorted values.

    Works on a (group, value, count) table like ``exact_median_by``, so it is
    exact and never holds a whole group in one task. With ``weight`` each row
    stands for that many occurrences of its value (a table already counted).
    """
    k = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(k.alias("__k"))
    w = Window.partitionBy(*keys).orderBy(value)
    ranked = counts.select(
        *keys, value, "__k",
        F.sum("__k").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__upto"),
        F.sum("__k").over(Window.partitionBy(*keys)).alias("__n"),
    )
    aggs = [F.max("__n").alias("n")]
    for name, q in fractions.items():
        rank = F.greatest(F.ceil(F.col("__n") * F.lit(q)), F.lit(1))
        hit = (F.col("__upto") - F.col("__k") < rank) & (F.col("__upto") >= rank)
        aggs.append(F.max(F.when(hit, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(*aggs)


def dense_ranks(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``df`` with ``rank``, ``running`` and ``total`` per group of ``keys``.

    ``rank`` is the dense rank of ``value``, largest first and NULL last;
    ``running`` sums all values ranked so far, ties included, and ``total``
    the whole group. Rows are dealt out by ranges of the value and ranked
    within a range; then each range adds what the ranges before it hold. Only
    one row per range is ordered in one task. The dealt rows are checkpointed,
    so a lost executor cannot move a range's borders.
    """
    shared_dir(df.sparkSession)
    order = F.desc_nulls_last(value)
    dealt = df.repartitionByRange(*keys, order).withColumn("__range", F.spark_partition_id()).checkpoint()
    own = Window.partitionBy(*keys, "__range").orderBy(order)
    upto = own.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = dealt.withColumns({"__rank": F.dense_rank().over(own), "__running": F.sum(value).over(upto)})
    ranges = ranked.groupBy(*keys, "__range").agg(F.max("__rank").alias("__ranks"), F.sum(value).alias("__sum"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(
        *keys, "__range", F.sum("__ranks").over(before).alias("__ranks_before"),
        F.sum("__sum").over(before).alias("__sum_before"), F.sum("__sum").over(group).alias("total"),
    )
    running = F.coalesce(F.col("__running") + F.col("__sum_before"), "__running", "__sum_before")
    return join_null_safe(ranked, offsets, [*keys, "__range"]).withColumns({
        "rank": (F.col("__rank") + F.coalesce("__ranks_before", F.lit(0))).cast("int"), "running": running,
    }).drop("__range", "__rank", "__running", "__ranks_before", "__sum_before")
