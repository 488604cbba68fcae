"""Reports over the NC fact and the raw NC register."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualimetry.functions.dates import month_start
from qualimetry.functions.measures import is_rework
from qualimetry.functions.text import is_bad_cost_text, is_bad_score_text, norm_key
from qualimetry.operators.joins import join_null_safe
from qualimetry.operators.ranking import exact_median_by
from qualimetry.operators.sessions import assign_sessions
from qualimetry.plans.facts import NC_FACT_SQL
from qualimetry.plans.model import model_for
from qualimetry.sources.erp import ErpSource

NUMERIC_TEXT_FIELDS = ("score1_text", "score2_text", "score3_text", "cost_text")


def quarantine_nc_numeric_text_df(src: ErpSource) -> DataFrame:
    """One row per (NC, field) whose score or cost text cannot be read as a number."""
    ncs = src.company("nonconformities")
    checks = []
    for f in NUMERIC_TEXT_FIELDS:
        bad = is_bad_cost_text(f) if f == "cost_text" else is_bad_score_text(f)
        checks.append(F.when(bad, F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))))
    return (
        ncs.select("nc_id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("bad"))
        .select("nc_id", "bad.field", "bad.value")
    )


def quarantine_nc_numeric_text(spark: SparkSession, source: str) -> DataFrame:
    """Company NCs whose score or cost text is not a number, with the field and raw text."""
    return quarantine_nc_numeric_text_df(ErpSource(spark, source))


def high_risk_open_ncs(spark: SparkSession, source: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Open NCs in the high risk band with their age on ``as_of``, one row per (NC, customer)."""
    nc = model_for(spark, source).nc.where((F.col("concluded") == 0) & (F.col("risk_band") == F.lit("Alto")))
    return nc.select(
        "nc_id", "customer_id", "segment", "family", "phase", "methodology", "risk_score", "opened_date",
        F.datediff(F.lit(as_of), F.col("opened_date")).alias("age_days"),
    ).dropDuplicates(["nc_id", "customer_id"])


AGE_BUCKETS = (("0-30", 30), ("31-90", 90), ("91-180", 180), ("181-365", 365))


def nc_aging_buckets(spark: SparkSession, source: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Open NCs per segment and age bucket on ``as_of``, with the oldest opening date."""
    nc = model_for(spark, source).nc.where(
        (F.col("concluded") == 0) & (F.col("opened_date") <= F.lit(as_of))
    )
    age = F.datediff(F.lit(as_of), F.col("opened_date"))
    bucket = None
    for label, upper in AGE_BUCKETS:
        bucket = F.when(age <= upper, F.lit(label)) if bucket is None else bucket.when(age <= upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(">365"))
    return nc.groupBy(norm_key("segment").alias("segment"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("ncs"), F.min("opened_date").alias("oldest_opened")
    )


def nc_resolution_stats_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Count, mean, exact median, minimum and maximum resolution days of concluded NCs per segment."""
    nc = (
        model_for(spark, source)
        .nc.where((F.col("concluded") == 1) & F.col("resolution_days").isNotNull())
        .withColumn("segment", norm_key("segment"))
    )
    stats = nc.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("resolution_days").alias("mean_days"),
        F.min("resolution_days").alias("min_days"),
        F.max("resolution_days").alias("max_days"),
    )
    median = exact_median_by(nc, ["segment"], "resolution_days", "median_days")
    return stats.join(median, "segment").select("segment", "n", "mean_days", "median_days", "min_days", "max_days")


def nc_closure_curve(spark: SparkSession, source: str, horizon: int = 365) -> DataFrame:
    """Share of NCs closed within d days of opening, d = 0..horizon, per methodology.

    Closed NCs are counted once per (methodology, clipped resolution day); a
    running sum over the day grid gives the cumulative share. The grid has
    horizon + 1 rows per methodology, whatever the data volume.
    """
    nc = model_for(spark, source).nc.where(F.col("opened_date").isNotNull())
    population = nc.groupBy("methodology").agg(F.count(F.lit(1)).alias("__pop"))
    closed = (
        nc.where((F.col("concluded") == 1) & F.col("resolution_days").isNotNull() & (F.col("resolution_days") <= horizon))
        .groupBy("methodology", F.greatest(F.col("resolution_days"), F.lit(0)).alias("day"))
        .agg(F.count(F.lit(1)).alias("__closed"))
    )
    grid = population.select("methodology", "__pop", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("day"))
    w = Window.partitionBy("methodology").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(closed, ["methodology", "day"], "left").select(
        "methodology",
        F.col("day").cast("int").alias("day"),
        (F.sum(F.coalesce("__closed", F.lit(0))).over(w) / F.col("__pop")).alias("closed_share"),
    )


def nc_verification_lag_by_family(spark: SparkSession, source: str) -> DataFrame:
    """Per defect family: concluded, verified, verified early, verified without conclusion, mean lag."""
    ncs = ErpSource(spark, source).company("nonconformities")
    both = F.col("concluded_ts").isNotNull() & F.col("verified_ts").isNotNull()
    lag_days = F.timestamp_diff("MICROSECOND", F.col("concluded_ts"), F.col("verified_ts")) / 86_400_000_000.0
    return ncs.groupBy("family").agg(
        F.count_if(F.col("concluded_ts").isNotNull()).alias("concluded"),
        F.count_if(both).alias("verified"),
        F.count_if(both & (F.col("verified_ts") < F.col("concluded_ts"))).alias("verified_before"),
        F.count_if(F.col("verified_ts").isNotNull() & F.col("concluded_ts").isNull()).alias("verified_unconcluded"),
        F.avg(F.when(both, lag_days)).alias("mean_lag_days"),
    )


def nc_risk_matrix(spark: SparkSession, source: str) -> DataFrame:
    """NCs per methodology and risk band with each band's share within its methodology."""
    nc = model_for(spark, source).nc
    cells = nc.groupBy("methodology", "risk_band").agg(
        F.count(F.lit(1)).alias("ncs"),
        F.count_if(F.col("concluded") == 0).alias("open_ncs"),
        F.avg("risk_score").alias("avg_risk_score"),
    )
    total = F.sum("ncs").over(Window.partitionBy("methodology"))
    return cells.select("methodology", "risk_band", "ncs", "open_ncs", (F.col("ncs") / total).alias("share"), "avg_risk_score")


def phase_month_nc_counts(spark: SparkSession, source: str) -> DataFrame:
    """NCs per phase and opening month, with the phase's share of the month."""
    nc = model_for(spark, source).nc.where(F.col("opened_date").isNotNull())
    cells = nc.groupBy("phase", month_start("opened_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("ncs"), F.count_if(F.col("concluded") == 0).alias("open_ncs")
    )
    total = F.sum("ncs").over(Window.partitionBy("month_start"))
    return cells.select("phase", "month_start", "ncs", "open_ncs", (F.col("ncs") / total).alias("share"))


def repeat_nc_work_orders(spark: SparkSession, source: str) -> DataFrame:
    """Work orders (structural included) with two or more NCs."""
    src = ErpSource(spark, source)
    ncs = src.company("nonconformities").select("nc_id", "work_order_id", "opened_ts", "concluded_ts")
    wo = src.company("work_orders").select("work_order_id", "work_order_no")
    per_wo = ncs.groupBy("work_order_id").agg(
        F.count_distinct("nc_id").alias("ncs"),
        F.to_date(F.min("opened_ts")).alias("first_opened"),
        F.to_date(F.max("opened_ts")).alias("last_opened"),
        F.count_distinct(F.when(F.col("concluded_ts").isNull(), F.col("nc_id"))).alias("open_ncs"),
    ).where(F.col("ncs") >= 2)
    return per_wo.join(wo, "work_order_id").select(
        "work_order_id", "work_order_no", "ncs", "first_opened", "last_opened", "open_ncs"
    )


def nc_recurrence_chains(spark: SparkSession, source: str, gap_days: int = 30) -> DataFrame:
    """Chains of NCs of one family for one customer, each opened within ``gap_days`` of the previous.

    Chains are gap-based sessions over the opening date, assigned per
    (customer, family, day) and stitched across days, so a customer with a
    large share of all NCs is not ordered in one task.
    """
    nc = (
        model_for(spark, source)
        .nc.where(F.col("customer_id").isNotNull() & F.col("family").isNotNull() & F.col("opened_date").isNotNull())
        .select("nc_id", "customer_id", "family", "opened_date")
        .distinct()
        .withColumn("__opened", F.col("opened_date").cast("timestamp_ntz"))
    )
    chained = assign_sessions(nc, ["customer_id", "family"], "__opened", "nc_id", gap_days * 86400)
    chains = chained.groupBy("customer_id", "family", "session_start").agg(
        F.min("opened_date").alias("chain_start"),
        F.max("opened_date").alias("chain_end"),
        F.count(F.lit(1)).alias("ncs"),
        F.min_by("nc_id", F.struct("opened_date", "nc_id")).alias("first_nc_id"),
    )
    return chains.where(F.col("ncs") >= 2).select("customer_id", "family", "chain_start", "chain_end", "ncs", "first_nc_id")


def top_customers_by_nc_cost(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Each year, the ``top`` customers whose NCs cost the most (NULL cost as 0)."""
    nc = (
        model_for(spark, source)
        .nc.where(F.col("customer_id").isNotNull() & F.col("opened_date").isNotNull())
        .select("nc_id", "customer_id", "opened_date", "cost")
        .dropDuplicates(["nc_id", "customer_id"])
    )
    per = nc.groupBy(F.year("opened_date").alias("year"), "customer_id").agg(
        F.sum(F.coalesce("cost", F.lit(0))).cast("decimal(28,4)").alias("total_cost"),
        F.count_distinct("nc_id").alias("nc_count"),
    )
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("total_cost"), "customer_id"))
    return per.withColumn("rank", rank).where(F.col("rank") <= top).select("year", "rank", "customer_id", "total_cost", "nc_count")


def top_families_per_segment(spark: SparkSession, source: str, top: int = 3) -> DataFrame:
    """The ``top`` most frequent defect families in each segment."""
    nc = model_for(spark, source).nc.withColumn("segment", norm_key("segment"))
    per = nc.groupBy("segment", "family").agg(
        F.count(F.lit(1)).alias("ncs"), F.sum("cost").cast("decimal(28,4)").alias("cost")
    )
    rank = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("ncs"), F.asc_nulls_first("family")))
    share = F.col("ncs") / F.sum("ncs").over(Window.partitionBy("segment"))
    return (
        per.select("*", rank.alias("rank"), share.alias("share"))
        .where(F.col("rank") <= top)
        .select("segment", "rank", "family", "ncs", "cost", "share")
    )


def nc_cost_pareto_by_family(spark: SparkSession, source: str, a_share: float = 0.8) -> DataFrame:
    """Pareto of NC cost by family: position, cumulative share and A/B class.

    The window runs over one row per family, a table bounded by the number
    of families, so its single partition stays small.
    """
    nc = model_for(spark, source).nc.where(F.col("cost").isNotNull())
    per = nc.groupBy("family").agg(F.sum("cost").cast("decimal(28,4)").alias("cost"))
    order = Window.orderBy(F.desc("cost"), F.asc_nulls_first("family"))
    running = F.sum("cost").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("cost").over(Window.partitionBy())
    ranked = per.select(
        "family", "cost",
        F.row_number().over(order).alias("position"),
        F.try_divide(running.cast("double"), F.nullif(total, F.lit(0)).cast("double")).alias("cumulative_share"),
    )
    before = F.lag("cumulative_share", 1, 0.0).over(Window.orderBy("position"))
    return ranked.select(
        "family", "position", "cost", "cumulative_share",
        F.when(F.col("cumulative_share").isNotNull() & (before < a_share), F.lit("A")).otherwise(F.lit("B")).alias("pareto_class"),
    )


def rolling_rework_share_3m(spark: SparkSession, source: str) -> DataFrame:
    """Per segment and month, the rework share of NCs opened in that month and the two before."""
    nc = model_for(spark, source).nc.where(F.col("opened_date").isNotNull())
    monthly = nc.groupBy(norm_key("segment").alias("segment"), month_start("opened_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(is_rework()).alias("__r")
    )
    span = monthly.groupBy("segment").agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = span.select("segment", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    filled = join_null_safe(months, monthly, ["segment", "month_start"], "left").withColumn(
        "__idx", F.year("month_start") * 12 + F.month("month_start")
    )
    w = Window.partitionBy("segment").orderBy("__idx").rangeBetween(-2, 0)
    ncs = F.sum(F.coalesce("__n", F.lit(0))).over(w)
    rework = F.sum(F.coalesce("__r", F.lit(0))).over(w)
    return filled.select(
        "segment", "month_start", ncs.alias("ncs_3m"), rework.alias("rework_3m"),
        F.try_divide(rework.cast("double"), F.nullif(ncs, F.lit(0)).cast("double")).alias("share_3m"),
    )


# --- reference SQL (DuckDB) -------------------------------------------------

_NC = f"WITH nc AS ({NC_FACT_SQL})"
_SCORE_BAD = "({x} IS NOT NULL AND trim({x}) <> '' AND NOT regexp_full_match(trim({x}), '-?[0-9]+'))"
_COST_BAD = (
    "(cost_text IS NOT NULL AND trim(translate(cost_text, ',.', '.')) <> '' "
    "AND NOT regexp_full_match(trim(translate(cost_text, ',.', '.')), '-?[0-9]+([.][0-9]+)?'))"
)

QUARANTINE_NC_NUMERIC_TEXT_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT nc_id, '{f}' AS field, {f} AS value FROM nonconformities WHERE company_id = 1 AND "
        + _SCORE_BAD.format(x=f)
        for f in ("score1_text", "score2_text", "score3_text")
    ]
    + [f"SELECT nc_id, 'cost_text', cost_text FROM nonconformities WHERE company_id = 1 AND {_COST_BAD}"]
)

HIGH_RISK_OPEN_NCS_SQL = f"""{_NC}
SELECT DISTINCT ON (nc_id, customer_id) nc_id, customer_id, segment, family, phase, methodology, risk_score,
  opened_date, CAST(DATE '2026-01-01' - opened_date AS INTEGER) AS age_days
FROM nc WHERE concluded = 0 AND risk_band = 'Alto'"""

NC_AGING_BUCKETS_SQL = f"""{_NC},
a AS (SELECT upper(rtrim(segment)) AS segment, opened_date, DATE '2025-12-31' - opened_date AS age FROM nc
      WHERE concluded = 0 AND opened_date <= DATE '2025-12-31')
SELECT segment, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
  WHEN age <= 365 THEN '181-365' ELSE '>365' END AS bucket, count(*) AS ncs, min(opened_date) AS oldest_opened
FROM a GROUP BY ALL"""

NC_RESOLUTION_STATS_BY_SEGMENT_SQL = f"""{_NC}
SELECT upper(rtrim(segment)) AS segment, count(*) AS n, avg(resolution_days) AS mean_days,
  CAST(median(resolution_days) AS DOUBLE) AS median_days, min(resolution_days) AS min_days,
  max(resolution_days) AS max_days
FROM nc WHERE concluded = 1 AND resolution_days IS NOT NULL GROUP BY ALL"""

NC_CLOSURE_CURVE_SQL = f"""{_NC},
p AS (SELECT methodology, count(*) AS pop FROM nc WHERE opened_date IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(unnest(range(0, 366)) AS INTEGER) AS day)
SELECT p.methodology, d.day,
  (SELECT count(*) FROM nc WHERE nc.methodology = p.methodology AND nc.opened_date IS NOT NULL
     AND concluded = 1 AND resolution_days <= d.day) / p.pop AS closed_share
FROM p, d"""

NC_VERIFICATION_LAG_BY_FAMILY_SQL = """SELECT family,
  count(*) FILTER (WHERE concluded_ts IS NOT NULL) AS concluded,
  count(*) FILTER (WHERE concluded_ts IS NOT NULL AND verified_ts IS NOT NULL) AS verified,
  count(*) FILTER (WHERE verified_ts < concluded_ts) AS verified_before,
  count(*) FILTER (WHERE verified_ts IS NOT NULL AND concluded_ts IS NULL) AS verified_unconcluded,
  avg(epoch_us(verified_ts) - epoch_us(concluded_ts)) / 86400000000.0 AS mean_lag_days
FROM nonconformities WHERE company_id = 1 GROUP BY family"""

NC_RISK_MATRIX_SQL = f"""{_NC}
SELECT methodology, risk_band, count(*) AS ncs, count(*) FILTER (WHERE concluded = 0) AS open_ncs,
  count(*) / sum(count(*)) OVER (PARTITION BY methodology) AS share, avg(risk_score) AS avg_risk_score
FROM nc GROUP BY methodology, risk_band"""

PHASE_MONTH_NC_COUNTS_SQL = f"""{_NC},
p AS (SELECT phase, CAST(date_trunc('month', opened_date) AS DATE) AS month_start, count(*) AS ncs,
        count(*) FILTER (WHERE concluded = 0) AS open_ncs FROM nc WHERE opened_date IS NOT NULL GROUP BY ALL)
SELECT phase, month_start, ncs, open_ncs, ncs / sum(ncs) OVER (PARTITION BY month_start) AS share FROM p"""

REPEAT_NC_WORK_ORDERS_SQL = """SELECT w.work_order_id, w.work_order_no, count(DISTINCT n.nc_id) AS ncs,
  CAST(min(n.opened_ts) AS DATE) AS first_opened, CAST(max(n.opened_ts) AS DATE) AS last_opened,
  count(DISTINCT n.nc_id) FILTER (WHERE n.concluded_ts IS NULL) AS open_ncs
FROM nonconformities n JOIN work_orders w ON n.work_order_id = w.work_order_id
WHERE n.company_id = 1 AND w.company_id = 1
GROUP BY w.work_order_id, w.work_order_no HAVING count(DISTINCT n.nc_id) >= 2"""

NC_RECURRENCE_CHAINS_SQL = f"""{_NC},
d AS (SELECT DISTINCT nc_id, customer_id, family, opened_date FROM nc
      WHERE customer_id IS NOT NULL AND family IS NOT NULL AND opened_date IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(opened_date) OVER w IS NULL OR opened_date - lag(opened_date) OVER w > 30
        THEN 1 ELSE 0 END AS st FROM d WINDOW w AS (PARTITION BY customer_id, family ORDER BY opened_date, nc_id)),
c AS (SELECT *, sum(st) OVER (PARTITION BY customer_id, family ORDER BY opened_date, nc_id
        ROWS UNBOUNDED PRECEDING) AS chain FROM s)
SELECT customer_id, family, min(opened_date) AS chain_start, max(opened_date) AS chain_end, count(*) AS ncs,
  arg_min(nc_id, (opened_date, nc_id)) AS first_nc_id
FROM c GROUP BY customer_id, family, chain HAVING count(*) >= 2"""

TOP_CUSTOMERS_BY_NC_COST_SQL = f"""{_NC},
d AS (SELECT DISTINCT ON (nc_id, customer_id) nc_id, customer_id, opened_date, cost FROM nc
      WHERE customer_id IS NOT NULL AND opened_date IS NOT NULL),
p AS (SELECT CAST(year(opened_date) AS INTEGER) AS year, customer_id,
        CAST(sum(coalesce(cost, 0)) AS DECIMAL(28,4)) AS total_cost, count(DISTINCT nc_id) AS nc_count
      FROM d GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_cost DESC, customer_id) AS INTEGER)
        AS rank FROM p)
SELECT year, rank, customer_id, total_cost, nc_count FROM r WHERE rank <= 10"""

TOP_FAMILIES_PER_SEGMENT_SQL = f"""{_NC},
p AS (SELECT upper(rtrim(segment)) AS segment, family, count(*) AS ncs, CAST(sum(cost) AS DECIMAL(28,4)) AS cost
      FROM nc GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY segment ORDER BY ncs DESC, family ASC NULLS FIRST)
        AS INTEGER) AS rank, ncs / sum(ncs) OVER (PARTITION BY segment) AS share FROM p)
SELECT segment, rank, family, ncs, cost, share FROM r WHERE rank <= 3"""

NC_COST_PARETO_BY_FAMILY_SQL = f"""{_NC},
p AS (SELECT family, CAST(sum(cost) AS DECIMAL(28,4)) AS cost FROM nc WHERE cost IS NOT NULL GROUP BY family),
r AS (SELECT family, cost, CAST(row_number() OVER o AS INTEGER) AS position,
        CAST(sum(cost) OVER (ORDER BY cost DESC, family ASC NULLS FIRST ROWS UNBOUNDED PRECEDING) AS DOUBLE)
          / nullif(CAST(sum(cost) OVER () AS DOUBLE), 0) AS cumulative_share
      FROM p WINDOW o AS (ORDER BY cost DESC, family ASC NULLS FIRST))
SELECT family, position, cost, cumulative_share,
  CASE WHEN cumulative_share IS NOT NULL AND coalesce(lag(cumulative_share) OVER (ORDER BY position), 0) < 0.8
    THEN 'A' ELSE 'B' END AS pareto_class
FROM r"""

ROLLING_REWORK_SHARE_3M_SQL = f"""{_NC},
m AS (SELECT upper(rtrim(segment)) AS segment, CAST(date_trunc('month', opened_date) AS DATE) AS month_start,
        count(*) AS n, count(*) FILTER (WHERE cost IS NOT NULL AND cost <> 0) AS r
      FROM nc WHERE opened_date IS NOT NULL GROUP BY ALL),
g AS (SELECT segment, CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
        AS month_start FROM m GROUP BY segment),
f AS (SELECT g.segment, g.month_start, coalesce(m.n, 0) AS n, coalesce(m.r, 0) AS r FROM g
      LEFT JOIN m ON g.segment IS NOT DISTINCT FROM m.segment AND g.month_start = m.month_start),
w AS (SELECT segment, month_start,
        sum(n) OVER (PARTITION BY segment ORDER BY month_start ROWS 2 PRECEDING) AS ncs_3m,
        sum(r) OVER (PARTITION BY segment ORDER BY month_start ROWS 2 PRECEDING) AS rework_3m FROM f)
SELECT segment, month_start, CAST(ncs_3m AS BIGINT) AS ncs_3m, CAST(rework_3m AS BIGINT) AS rework_3m,
  CAST(rework_3m AS DOUBLE) / nullif(ncs_3m, 0) AS share_3m FROM w"""
