"""Shop-floor reports over time entries (bookings).

Time entries are the largest table. They arrive with resent copies (same
entry_id, equal rows), so most reports first keep one row per entry_id; the
deduplication shuffles on entry_id, a key without skew. Aggregates are
grouped before any join to the step and work-order tables wherever the
grouping allows it, so a catch-all step holding a large share of all
bookings is collapsed by the partial aggregate inside each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualimetry.functions.dates import month_start
from qualimetry.functions.text import norm_key, parse_cost
from qualimetry.operators.filters import filter_excluded_segment
from qualimetry.operators.joins import join_null_safe
from qualimetry.operators.sessions import sessions
from qualimetry.plans.storage import new_run_dir
from qualimetry.sources.erp import ErpSource


def unique_entries(entries: DataFrame) -> DataFrame:
    """One row per entry_id; resent copies are equal rows, so any one of them is the booking.

    Few bookings have copies, so they are dealt out by id before copies are
    looked for: a task that reads a file need not hold all its ids.
    """
    return entries.repartition("entry_id").dropDuplicates(["entry_id"])


def dedupe_time_entries_df(src: ErpSource) -> DataFrame:
    # Copies are equal in every column; comparing whole rows hashes where picking a row's text would sort.
    return src.table("time_entries").distinct()


def dedupe_time_entries(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the time-entry table without resent copies and return the written table."""
    out = target or new_run_dir(spark, "dedupe_time_entries")
    dedupe_time_entries_df(ErpSource(spark, source)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def daily_shop_floor_load(spark: SparkSession, source: str) -> DataFrame:
    """Bookings, minutes, active operators and the hottest step's share per company and day."""
    # Copies are equal rows. Comparing all columns gives both uses below the same shuffle, so the table is read once.
    entries = ErpSource(spark, source).table("time_entries").select("entry_id", "company_id", "step_id", "operator_id", "entry_ts", "minutes").distinct()
    hottest = (
        entries.groupBy("step_id").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.min_by("step_id", F.struct(-F.col("n"), F.col("step_id"))).alias("step_id"))
    )
    hot = F.col("step_id") == hottest.scalar()
    return entries.groupBy("company_id", F.to_date("entry_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("minutes").alias("minutes"),
        F.count_distinct("operator_id").alias("operators"),
        (F.count_if(hot) / F.count(F.lit(1))).alias("hot_share"),
    )


def late_time_entries(spark: SparkSession, source: str, late_after_hours: int = 24) -> DataFrame:
    """Per company and month of the work: bookings, late ones, their share and the largest delay."""
    entries = unique_entries(ErpSource(spark, source).table("time_entries"))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("entry_ts"), F.col("recorded_ts"))
    late = delay_us > F.lit(late_after_hours * 3_600_000_000)
    return entries.groupBy("company_id", month_start("entry_ts").alias("month_start")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(late).alias("late"),
        (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
        (F.max(delay_us) / 3_600_000_000.0).alias("max_delay_hours"),
    )


def operator_daily_minutes(spark: SparkSession, source: str, limit_minutes: int = 600) -> DataFrame:
    """Minutes per operator and day, flagging days above ten hours."""
    entries = unique_entries(ErpSource(spark, source).company("time_entries").where(F.col("operator_id").isNotNull()))
    minutes = F.coalesce(F.sum("minutes"), F.lit(0))
    return entries.groupBy("operator_id", F.to_date("entry_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("entries"), minutes.alias("minutes"), (minutes > limit_minutes).alias("over_ten_hours")
    )


def workstation_minutes_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Bookings, minutes and distinct steps per workstation and month.

    Entries are summed per (step, month) before the join to steps, so the
    join sees one row per step and month.
    """
    src = ErpSource(spark, source)
    per_step = unique_entries(src.company("time_entries")).groupBy("step_id", month_start("entry_ts").alias("month_start")).agg(
        F.count(F.lit(1)).alias("__n"), F.sum("minutes").alias("__m")
    )
    steps = src.company("process_steps").select("step_id", "workstation")
    return per_step.join(steps, "step_id").groupBy("workstation", "month_start").agg(
        F.sum("__n").alias("entries"), F.sum("__m").alias("minutes"), F.count_distinct("step_id").alias("steps")
    )


def orphan_time_entries(spark: SparkSession, source: str) -> DataFrame:
    """Company bookings that reach no company work order, with the reason.

    The reason is worked out per step, so the bookings are joined once and a
    step with very many of them can be split at run time.
    """
    src = ErpSource(spark, source)
    cid = src.config.company_id
    entries = unique_entries(src.company("time_entries")).select("entry_id", "step_id")
    steps_all = src.table("process_steps")
    own = steps_all.where(F.col("company_id") == cid).select("step_id", F.col("work_order_id").alias("__wo"))
    other = steps_all.where(F.col("company_id") != cid).select("step_id").distinct().withColumn("__other", F.lit(True))
    wo = src.company("work_orders").select(F.col("work_order_id").alias("__wo"), F.lit(True).alias("__has_wo"))
    reason = (
        F.when(F.col("__has_wo").isNotNull(), F.lit("reached"))
        .when(F.col("__wo").isNotNull(), F.lit("no_work_order"))
        .when(F.col("__other").isNotNull(), F.lit("step_other_company"))
        .otherwise(F.lit("no_step"))
    )
    steps = own.join(other, "step_id", "full").join(wo, "__wo", "left").select("step_id", reason.alias("__reason"))
    joined = entries.join(steps, "step_id", "left")
    return joined.select("entry_id", "step_id", F.coalesce("__reason", F.lit("no_step")).alias("reason")).where(F.col("reason") != "reached")


def step_skew_profile(spark: SparkSession, source: str, top: int = 20) -> DataFrame:
    """The steps with the most bookings, their share and the cumulative share.

    The top steps come from a distributed top-k (each task keeps its best
    ``top`` rows) and the total from a scalar aggregate, so no window runs
    over all steps; the ranking window sees ``top`` rows only.
    """
    src = ErpSource(spark, source)
    per_step = unique_entries(src.company("time_entries")).groupBy("step_id").agg(F.count(F.lit(1)).alias("entries"))
    total = per_step.agg(F.sum("entries")).scalar()
    top_steps = per_step.orderBy(F.desc("entries"), "step_id").limit(top)
    order = Window.orderBy(F.desc("entries"), "step_id")
    steps = src.company("process_steps").select("step_id", "work_order_id")
    share = F.col("entries") / total
    return top_steps.join(steps, "step_id", "left").select(
        F.row_number().over(order).cast("int").alias("rank"), "step_id", "work_order_id", "entries",
        share.alias("share"),
        F.sum(share).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cumulative_share"),
    )


def time_entry_sessions(spark: SparkSession, source: str, gap_hours: int = 4) -> DataFrame:
    """Work sessions per step: bookings separated by gaps of more than ``gap_hours``."""
    entries = unique_entries(ErpSource(spark, source).company("time_entries")).select("step_id", "entry_id", "entry_ts", "minutes")
    return sessions(entries, ["step_id"], "entry_ts", "entry_id", gap_hours * 3600, "minutes").select(
        "step_id", "session_start", "session_end", "entries", "minutes"
    )


def daily_minutes_anomalies(spark: SparkSession, source: str, days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Workstation days whose minutes exceed the previous ``days`` days' mean by ``sigmas`` deviations.

    Daily totals are one row per workstation and day (days without bookings
    filled with 0), so the trailing window works on a small table.
    """
    src = ErpSource(spark, source)
    entries = unique_entries(src.company("time_entries"))
    steps = src.company("process_steps").select("step_id", "workstation")
    per_step_day = entries.groupBy("step_id", F.to_date("entry_ts").alias("entry_date")).agg(F.sum("minutes").alias("__m"))
    daily = per_step_day.join(steps, "step_id").groupBy("workstation", "entry_date").agg(
        F.coalesce(F.sum("__m"), F.lit(0)).alias("__m")
    )
    span = daily.groupBy("workstation").agg(F.min("entry_date").alias("lo"), F.max("entry_date").alias("hi"))
    grid = span.select("workstation", "lo", F.explode(F.sequence("lo", "hi")).alias("entry_date"))
    filled = join_null_safe(grid, daily, ["workstation", "entry_date"], "left").withColumn("minutes", F.coalesce("__m", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("workstation").orderBy("entry_date").rowsBetween(-days, -1)
    scored = filled.select(
        "workstation", "entry_date", "minutes", "lo",
        F.avg("minutes").over(w).alias("baseline_mean"),
        F.stddev_pop("minutes").over(w).alias("baseline_std"),
    )
    return scored.where(
        (F.datediff("entry_date", "lo") >= days) & (F.col("minutes") > F.col("baseline_mean") + sigmas * F.col("baseline_std"))
    ).select("workstation", "entry_date", "minutes", "baseline_mean", "baseline_std")


def step_activity(bookings: DataFrame) -> DataFrame:
    """Bookings reduced to one row per step, one per step and day and one per step and operator.

    A catch-all step has no more rows than it has days and operators, not one
    for each pair of them.
    """
    totals = unique_entries(bookings).groupBy("step_id").agg(
        F.min("entry_ts").alias("__first"), F.max("entry_ts").alias("__last"),
        F.count(F.lit(1)).alias("__n"), F.sum("minutes").alias("__m"),
    )
    # Copies add no day and no operator.
    days = bookings.select("step_id", F.to_date("entry_ts").alias("__day")).distinct()
    operators = bookings.select("step_id", "operator_id").distinct()
    return totals.unionByName(days, allowMissingColumns=True).unionByName(operators, allowMissingColumns=True)


def work_order_activity(spark: SparkSession, source: str) -> DataFrame:
    """Per work order (structural included): first and last booking, bookings, minutes, days, operators."""
    src = ErpSource(spark, source)
    reduced = step_activity(src.company("time_entries"))
    steps = src.company("process_steps").select("step_id", "work_order_id")
    wo = src.company("work_orders").select("work_order_id", "work_order_no")
    return (
        reduced.join(steps, "step_id").join(wo, "work_order_id")
        .groupBy("work_order_id", "work_order_no")
        .agg(
            F.min("__first").alias("first_entry_ts"), F.max("__last").alias("last_entry_ts"),
            F.sum("__n").alias("entries"), F.sum("__m").alias("minutes"),
            F.count_distinct("__day").alias("days"), F.count_distinct("operator_id").alias("operators"),
        )
    )


# --- reference SQL (DuckDB) -------------------------------------------------

_TE1 = "te AS (SELECT DISTINCT * FROM time_entries WHERE company_id = 1)"
_PS1 = "ps AS (SELECT * FROM process_steps WHERE company_id = 1)"

DEDUPE_TIME_ENTRIES_SQL = "SELECT DISTINCT * FROM time_entries"

DAILY_SHOP_FLOOR_LOAD_SQL = """WITH te AS (SELECT DISTINCT * FROM time_entries),
hot AS (SELECT step_id FROM te GROUP BY step_id ORDER BY count(*) DESC, step_id LIMIT 1)
SELECT company_id, CAST(entry_ts AS DATE) AS date, count(*) AS entries, sum(minutes) AS minutes,
  count(DISTINCT operator_id) AS operators,
  count(*) FILTER (WHERE step_id = (SELECT step_id FROM hot)) / count(*) AS hot_share
FROM te GROUP BY ALL"""

LATE_TIME_ENTRIES_SQL = """WITH te AS (SELECT DISTINCT *, epoch_us(recorded_ts) - epoch_us(entry_ts) AS d FROM time_entries)
SELECT company_id, CAST(date_trunc('month', entry_ts) AS DATE) AS month_start, count(*) AS entries,
  count(*) FILTER (WHERE d > 86400000000) AS late, count(*) FILTER (WHERE d > 86400000000) / count(*) AS late_share,
  max(d) / 3600000000.0 AS max_delay_hours
FROM te GROUP BY ALL"""

OPERATOR_DAILY_MINUTES_SQL = f"""WITH {_TE1}
SELECT operator_id, CAST(entry_ts AS DATE) AS date, count(*) AS entries,
  CAST(coalesce(sum(minutes), 0) AS BIGINT) AS minutes, coalesce(sum(minutes), 0) > 600 AS over_ten_hours
FROM te WHERE operator_id IS NOT NULL GROUP BY ALL"""

WORKSTATION_MINUTES_BY_MONTH_SQL = f"""WITH {_TE1}, {_PS1}
SELECT ps.workstation, CAST(date_trunc('month', te.entry_ts) AS DATE) AS month_start, count(*) AS entries,
  sum(te.minutes) AS minutes, count(DISTINCT te.step_id) AS steps
FROM te JOIN ps ON te.step_id = ps.step_id GROUP BY ALL"""

ORPHAN_TIME_ENTRIES_SQL = f"""WITH {_TE1}, {_PS1}
SELECT te.entry_id, te.step_id,
  CASE WHEN ps.step_id IS NULL AND EXISTS (SELECT 1 FROM process_steps o WHERE o.company_id <> 1
         AND o.step_id = te.step_id) THEN 'step_other_company'
       WHEN ps.step_id IS NULL THEN 'no_step' ELSE 'no_work_order' END AS reason
FROM te LEFT JOIN ps ON te.step_id = ps.step_id
WHERE ps.step_id IS NULL OR NOT EXISTS (SELECT 1 FROM work_orders w WHERE w.company_id = 1
  AND w.work_order_id = ps.work_order_id)"""

STEP_SKEW_PROFILE_SQL = f"""WITH {_TE1}, {_PS1},
c AS (SELECT step_id, count(*) AS entries FROM te GROUP BY step_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY entries DESC, step_id) AS INTEGER) AS rank, step_id, entries,
        entries / sum(entries) OVER () AS share FROM c)
SELECT r.rank, r.step_id, ps.work_order_id, r.entries, r.share,
  sum(r.share) OVER (ORDER BY r.rank ROWS UNBOUNDED PRECEDING) AS cumulative_share
FROM r LEFT JOIN ps ON r.step_id = ps.step_id WHERE r.rank <= 20"""

TIME_ENTRY_SESSIONS_SQL = f"""WITH {_TE1},
s AS (SELECT *, CASE WHEN lag(entry_ts) OVER w IS NULL OR entry_ts > lag(entry_ts) OVER w + INTERVAL 4 HOUR
        THEN 1 ELSE 0 END AS st FROM te WINDOW w AS (PARTITION BY step_id ORDER BY entry_ts, entry_id)),
g AS (SELECT *, sum(st) OVER (PARTITION BY step_id ORDER BY entry_ts, entry_id ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT step_id, min(entry_ts) AS session_start, max(entry_ts) AS session_end, count(*) AS entries,
  sum(minutes) AS minutes FROM g GROUP BY step_id, sid"""

DAILY_MINUTES_ANOMALIES_SQL = f"""WITH {_TE1}, {_PS1},
d AS (SELECT ps.workstation, CAST(te.entry_ts AS DATE) AS entry_date, coalesce(sum(te.minutes), 0) AS m
      FROM te JOIN ps ON te.step_id = ps.step_id GROUP BY ALL),
span AS (SELECT workstation, min(entry_date) AS lo, max(entry_date) AS hi FROM d GROUP BY workstation),
g AS (SELECT workstation, lo, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS entry_date FROM span),
f AS (SELECT g.workstation, g.entry_date, g.lo, CAST(coalesce(d.m, 0) AS BIGINT) AS minutes FROM g
      LEFT JOIN d ON g.workstation IS NOT DISTINCT FROM d.workstation AND g.entry_date = d.entry_date),
w AS (SELECT *, avg(minutes) OVER x AS baseline_mean, stddev_pop(minutes) OVER x AS baseline_std FROM f
      WINDOW x AS (PARTITION BY workstation ORDER BY entry_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT workstation, entry_date, minutes, baseline_mean, baseline_std FROM w
WHERE entry_date - lo >= 28 AND minutes > baseline_mean + 3 * baseline_std"""

WORK_ORDER_ACTIVITY_SQL = f"""WITH {_TE1}, {_PS1}
SELECT w.work_order_id, w.work_order_no, min(te.entry_ts) AS first_entry_ts, max(te.entry_ts) AS last_entry_ts,
  count(*) AS entries, sum(te.minutes) AS minutes, count(DISTINCT CAST(te.entry_ts AS DATE)) AS days,
  count(DISTINCT te.operator_id) AS operators
FROM te JOIN ps ON te.step_id = ps.step_id JOIN work_orders w ON ps.work_order_id = w.work_order_id
WHERE w.company_id = 1 GROUP BY w.work_order_id, w.work_order_no"""


def work_order_rework_hours(spark: SparkSession, source: str) -> DataFrame:
    """Per segment: booked minutes on work orders with a rework NC against those without.

    Work orders (structural included) take their segment from their quote
    line (customer material and missing segments left out). A work order is
    a rework order when one of its NCs has a cost that is set and not zero.
    Minutes are summed per step over distinct bookings before the joins.
    """
    src = ErpSource(spark, source)
    per_step = unique_entries(src.company("time_entries")).groupBy("step_id").agg(F.sum("minutes").alias("__m"))
    steps = src.company("process_steps").select("step_id", "work_order_id")
    minutes = per_step.join(steps, "step_id").groupBy("work_order_id").agg(F.sum("__m").alias("__m"))
    ql = filter_excluded_segment(src.company("quote_lines"), config=src.config).select(
        "quote_line_guid", norm_key("segment").alias("segment")
    )
    orders = src.company("work_orders").select("work_order_id", "quote_line_guid").join(ql, "quote_line_guid")
    cost = parse_cost("cost_text")
    rework = (
        src.company("nonconformities").where(F.col("work_order_id").isNotNull())
        .groupBy("work_order_id").agg(F.max((cost.isNotNull() & (cost != 0)).cast("int")).alias("__rework"))
    )
    flagged = orders.join(rework, "work_order_id", "left").join(minutes, "work_order_id", "left")
    is_rework = F.coalesce("__rework", F.lit(0)) == 1
    return flagged.groupBy("segment").agg(
        F.count_distinct(F.when(is_rework, F.col("work_order_id"))).alias("rework_orders"),
        F.coalesce(F.sum(F.when(is_rework, F.col("__m"))), F.lit(0)).alias("rework_minutes"),
        F.count_distinct(F.when(~is_rework, F.col("work_order_id"))).alias("other_orders"),
        F.coalesce(F.sum(F.when(~is_rework, F.col("__m"))), F.lit(0)).alias("other_minutes"),
    ).select(
        "segment", "rework_orders", "rework_minutes", "other_orders", "other_minutes",
        F.try_divide(F.col("rework_minutes").cast("double"), F.nullif("rework_orders", F.lit(0)).cast("double")).alias("minutes_per_rework_order"),
        F.try_divide(F.col("other_minutes").cast("double"), F.nullif("other_orders", F.lit(0)).cast("double")).alias("minutes_per_other_order"),
    )


WORK_ORDER_REWORK_HOURS_SQL = """WITH te AS (SELECT DISTINCT * FROM time_entries WHERE company_id = 1),
m AS (SELECT ps.work_order_id, sum(te.minutes) AS mins FROM te
      JOIN process_steps ps ON ps.step_id = te.step_id AND ps.company_id = 1 GROUP BY 1),
c AS (SELECT work_order_id, trim(translate(cost_text, ',.', '.')) AS t FROM nonconformities
      WHERE company_id = 1 AND work_order_id IS NOT NULL),
r AS (SELECT work_order_id, max(CASE WHEN t = '' THEN 0 WHEN regexp_full_match(t, '-?[0-9]+([.][0-9]+)?')
        AND CAST(t AS DECIMAL(18,4)) <> 0 THEN 1 ELSE 0 END) AS rw FROM c GROUP BY 1),
o AS (SELECT w.work_order_id, upper(rtrim(ql.segment)) AS segment, coalesce(r.rw, 0) = 1 AS rework, m.mins
      FROM work_orders w JOIN quote_lines ql ON w.quote_line_guid = ql.quote_line_guid
      LEFT JOIN r ON r.work_order_id = w.work_order_id LEFT JOIN m ON m.work_order_id = w.work_order_id
      WHERE w.company_id = 1 AND ql.company_id = 1 AND upper(rtrim(ql.segment)) <> 'MATERIAL DE CLIENTE')
SELECT segment, count(DISTINCT work_order_id) FILTER (WHERE rework) AS rework_orders,
  coalesce(sum(mins) FILTER (WHERE rework), 0) AS rework_minutes,
  count(DISTINCT work_order_id) FILTER (WHERE NOT rework) AS other_orders,
  coalesce(sum(mins) FILTER (WHERE NOT rework), 0) AS other_minutes,
  CAST(coalesce(sum(mins) FILTER (WHERE rework), 0) AS DOUBLE)
    / nullif(count(DISTINCT work_order_id) FILTER (WHERE rework), 0) AS minutes_per_rework_order,
  CAST(coalesce(sum(mins) FILTER (WHERE NOT rework), 0) AS DOUBLE)
    / nullif(count(DISTINCT work_order_id) FILTER (WHERE NOT rework), 0) AS minutes_per_other_order
FROM o GROUP BY segment"""
