"""The twelve dashboard measures as aggregate Columns.

A measure set is evaluated from three row sets, each aggregated once:

* N, NC fact rows under the current filters (count, cost, rework, scores, open),
* C, NC fact rows seen through their closing date (closed count),
* I, invoice fact rows (revenue).

The partial results carry private ``__`` columns; ``finish_measures`` turns
them into the published measures with the blank and zero rules applied last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURE_COLUMNS = (
    "nc_count", "nc_count_card", "total_cost", "total_revenue", "rework_count",
    "rework_cost_to_revenue", "rework_share", "avg_severity", "avg_urgency", "avg_trend",
    "open_count", "closed_count",
)

PARTIAL_COLUMNS = ("__n", "__cost", "__rework", "__sev", "__urg", "__trend", "__open", "__closed", "__revenue")


def is_rework(cost: Column | None = None) -> Column:
    """Rework means a cost that is set and not zero (negative costs count)."""
    c = F.col("cost") if cost is None else cost
    return c.isNotNull() & (c != F.lit(0))


def nc_partials() -> list[Column]:
    """Aggregates over N rows."""
    gut_done = (F.col("methodology") == F.lit("GUT")) & (F.col("concluded") == F.lit(1))
    return [
        F.count(F.lit(1)).alias("__n"),
        F.sum("cost").alias("__cost"),
        F.count_if(is_rework()).alias("__rework"),
        F.avg(F.when(gut_done, F.col("score1"))).alias("__sev"),
        F.avg(F.when(gut_done, F.col("score2"))).alias("__urg"),
        F.avg(F.when(gut_done, F.col("score3"))).alias("__trend"),
        F.count_if(F.col("concluded") == F.lit(0)).alias("__open"),
    ]


def closed_partials() -> list[Column]:
    """Aggregates over C rows."""
    return [F.count(F.lit(1)).alias("__closed")]


def revenue_partials() -> list[Column]:
    """Aggregates over I rows."""
    return [F.sum("line_value").alias("__revenue")]


def cost_to_revenue(cost: Column, revenue: Column) -> Column:
    """Cost over revenue, 0 without cost; zero or missing revenue gives +/-Infinity or NaN."""
    c = cost.cast("double")
    r = revenue.cast("double")
    no_revenue = r.isNull() | (r == F.lit(0.0))
    by_sign = (
        F.when(c > 0, F.lit(float("inf")))
        .when(c < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )
    return F.when(c.isNull(), F.lit(0.0)).when(no_revenue, by_sign).otherwise(F.try_divide(c, r))


def combine_partials(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """Union per-branch partials and regroup by ``keys`` (NULL keys form groups).

    Each branch has at most one row per key, so the regroup takes the one
    non-NULL value per column with ``max``, which keeps each column's type.
    """
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    for c in PARTIAL_COLUMNS:
        if c not in union.columns:
            union = union.withColumn(c, F.lit(None).cast("bigint"))
    aggs = [F.max(c).alias(c) for c in PARTIAL_COLUMNS]
    return union.groupBy(*keys).agg(*aggs) if keys else union.agg(*aggs)


def finish_measures(partials: DataFrame, keys: list[str]) -> DataFrame:
    """The twelve measures from combined partials."""
    n = F.col("__n")
    rework = F.nullif(F.col("__rework"), F.lit(0))
    nc_count = F.nullif(n, F.lit(0))
    return partials.select(
        *keys,
        nc_count.cast("bigint").alias("nc_count"),
        F.coalesce(n, F.lit(0)).cast("bigint").alias("nc_count_card"),
        F.col("__cost").cast("decimal(28,4)").alias("total_cost"),
        F.col("__revenue").cast("decimal(29,2)").alias("total_revenue"),
        rework.cast("bigint").alias("rework_count"),
        cost_to_revenue(F.col("__cost"), F.col("__revenue")).alias("rework_cost_to_revenue"),
        F.coalesce(F.try_divide(rework.cast("double"), nc_count.cast("double")), F.lit(0.0)).alias("rework_share"),
        F.coalesce(F.col("__sev"), F.lit(0.0)).alias("avg_severity"),
        F.coalesce(F.col("__urg"), F.lit(0.0)).alias("avg_urgency"),
        F.coalesce(F.col("__trend"), F.lit(0.0)).alias("avg_trend"),
        F.coalesce(F.col("__open"), F.lit(0)).cast("bigint").alias("open_count"),
        F.nullif(F.col("__closed"), F.lit(0)).cast("bigint").alias("closed_count"),
    )
