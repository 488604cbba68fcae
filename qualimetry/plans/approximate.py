"""Distinct counts and order statistics at scale.

Distinct counts use HLL sketches, which aggregate partially inside each map
task and merge across tasks, so memory per group is fixed whatever the group
size; at small cardinalities the sketch keeps exact coupon lists. Quantiles
and heavy steps are computed exactly from (group, value, count) tables,
which are bounded by the number of distinct values: exact answers at the
cost of one partial-aggregated shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.functions.dates import month_start
from qualimetry.operators.ranking import exact_quantiles_by
from qualimetry.plans.model import model_for
from qualimetry.plans.shop_floor import unique_entries
from qualimetry.sources.erp import ErpSource

SKETCH_LG_K = 14


def approx_distinct(column: str) -> F.Column:
    """Estimated count of distinct non-NULL values (HLL sketch, relative error below 1%)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), SKETCH_LG_K))


def approx_distinct_operators_by_workstation_month(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct operators per workstation and month, with the exact booking count."""
    src = ErpSource(spark, source)
    steps = src.company("process_steps").select("step_id", "workstation")
    per_step = src.company("time_entries").groupBy("step_id", month_start("entry_ts").alias("month")).agg(
        F.hll_sketch_agg("operator_id", SKETCH_LG_K).alias("__ops"), F.count(F.lit(1)).alias("__n")
    )
    return per_step.join(steps, "step_id").groupBy("workstation", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("__ops")).alias("operators"), F.sum("__n").alias("bookings")
    )


def approx_booking_minutes_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Median, 90th and 99th percentile of booking minutes per workstation."""
    src = ErpSource(spark, source)
    entries = unique_entries(src.company("time_entries")).where(F.col("minutes").isNotNull())
    per_value = entries.groupBy("step_id", "minutes").agg(F.count(F.lit(1)).alias("__k"))
    steps = src.company("process_steps").select("step_id", "workstation")
    weighted = per_value.join(steps, "step_id")
    q = exact_quantiles_by(weighted, ["workstation"], "minutes", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, weight="__k")
    return q.select("workstation", "n", "p50", "p90", "p99")


def approx_heavy_steps(spark: SparkSession, source: str, support: float = 0.01) -> DataFrame:
    """Steps holding at least ``support`` of all bookings, with their booking counts and share.

    Counts are exact: one aggregate per step, with the total a scalar
    aggregate over the per-step table.
    """
    entries = unique_entries(ErpSource(spark, source).company("time_entries"))
    per_step = entries.groupBy("step_id").agg(F.count(F.lit(1)).alias("est_bookings"))
    total = per_step.agg(F.sum("est_bookings")).scalar()
    return (
        per_step.select("step_id", "est_bookings", (F.col("est_bookings") / total).alias("share"))
        .where(F.col("share") >= support)
    )


def approx_resolution_days_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Median and 90th percentile of resolution days of concluded NCs per segment and methodology."""
    nc = (
        model_for(spark, source).nc.where(F.col("concluded") == 1)
        .select("nc_id", "segment", "methodology", "resolution_days").dropDuplicates(["nc_id"])
    )
    q = exact_quantiles_by(nc, ["segment", "methodology"], "resolution_days", {"p50": 0.5, "p90": 0.9})
    return q.select("segment", "methodology", "n", "p50", "p90")


def approx_daily_active_steps(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct steps and work orders with bookings per day, with exact booking counts."""
    src = ErpSource(spark, source)
    entries = unique_entries(src.company("time_entries"))
    per_step = entries.groupBy("step_id", F.to_date("entry_ts").alias("entry_date")).agg(F.count(F.lit(1)).alias("__n"))
    steps = src.company("process_steps").select("step_id", "work_order_id")
    return per_step.join(steps, "step_id").groupBy("entry_date").agg(
        approx_distinct("step_id").alias("steps"),
        approx_distinct("work_order_id").alias("work_orders"),
        F.sum("__n").alias("bookings"),
    )


# --- reference SQL (DuckDB): exact values; the sketches must stay within the stated error ---

_TE1 = "te AS (SELECT DISTINCT * FROM time_entries WHERE company_id = 1)"
_PS1 = "ps AS (SELECT * FROM process_steps WHERE company_id = 1)"

EXACT_DISTINCT_OPERATORS_BY_WORKSTATION_MONTH_SQL = f"""WITH {_PS1}
SELECT ps.workstation, CAST(date_trunc('month', t.entry_ts) AS DATE) AS month,
  count(DISTINCT t.operator_id) AS operators, count(*) AS bookings
FROM time_entries t JOIN ps ON t.step_id = ps.step_id WHERE t.company_id = 1 GROUP BY ALL"""

EXACT_DAILY_ACTIVE_STEPS_SQL = f"""WITH {_TE1}, {_PS1}
SELECT CAST(te.entry_ts AS DATE) AS entry_date, count(DISTINCT te.step_id) AS steps,
  count(DISTINCT ps.work_order_id) AS work_orders, count(*) AS bookings
FROM te JOIN ps ON te.step_id = ps.step_id GROUP BY ALL"""

EXACT_HEAVY_STEPS_SQL = f"""WITH {_TE1},
c AS (SELECT step_id, count(*) AS est_bookings FROM te GROUP BY 1)
SELECT step_id, est_bookings, est_bookings / sum(est_bookings) OVER () AS share FROM c
QUALIFY est_bookings >= 0.01 * sum(est_bookings) OVER ()"""

EXACT_BOOKING_MINUTES_QUANTILES_SQL = f"""WITH {_TE1}, {_PS1},
v AS (SELECT ps.workstation, te.minutes, row_number() OVER (PARTITION BY ps.workstation ORDER BY te.minutes) AS r,
        count(*) OVER (PARTITION BY ps.workstation) AS n
      FROM te JOIN ps ON te.step_id = ps.step_id WHERE te.minutes IS NOT NULL)
SELECT workstation, max(n) AS n,
  max(minutes) FILTER (WHERE r = greatest(ceil(0.5 * n), 1)) AS p50,
  max(minutes) FILTER (WHERE r = greatest(ceil(0.9 * n), 1)) AS p90,
  max(minutes) FILTER (WHERE r = greatest(ceil(0.99 * n), 1)) AS p99
FROM v GROUP BY workstation"""
