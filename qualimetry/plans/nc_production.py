"""Non-conformities seen against the shop-floor work on their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualimetry.functions.dates import month_start
from qualimetry.functions.text import norm_key
from qualimetry.operators.asof import before_and_after
from qualimetry.operators.filters import filter_excluded_segment
from qualimetry.plans.facts import NC_FACT_SQL, nc_commercial_context
from qualimetry.plans.shop_floor import unique_entries
from qualimetry.sources.erp import ErpSource


def nc_production_trace(spark: SparkSession, source: str) -> DataFrame:
    """Per NC with an opening time and a work order: the last booking before it opened, and the work before and after.

    Shows which step, workstation and operator an NC most likely stems from.
    NCs of one order opened at the same time share one lookup.
    """
    src = ErpSource(spark, source)
    orders = src.company("work_orders").select("work_order_id")
    ncs = src.company("nonconformities").where("opened_ts IS NOT NULL").select("nc_id", "work_order_id", "opened_ts").join(orders, "work_order_id", "left_semi")
    steps = src.company("process_steps").select("step_id", "work_order_id", "workstation")
    entries = unique_entries(src.company("time_entries").select("entry_id", "step_id", "operator_id", "entry_ts", "minutes"))
    work = before_and_after(ncs, entries, steps, "work_order_id", "step_id", "opened_ts", "entry_ts", "entry_id", "minutes")
    return ncs.join(work, ["work_order_id", "opened_ts"]).select(
        "nc_id",
        "work_order_id",
        F.col("last.entry_ts").alias("last_entry_ts"),
        F.col("last.step_id").alias("last_step_id"),
        F.col("last.workstation").alias("last_workstation"),
        F.col("last.operator_id").alias("last_operator_id"),
        F.col("events_before").alias("bookings_before"),
        F.col("amount_before").alias("minutes_before"),
        F.col("events_after").alias("bookings_after"),
        F.col("amount_after").alias("minutes_after"),
    )


def nc_rate_control_chart(spark: SparkSession, source: str, sigmas: float = 3.0) -> DataFrame:
    """NCs per active work order, by segment and month, with control limits that follow the number of active orders.

    A work order is active in a month with a booking. The centre line is the
    segment's rate over all its months; a month with few orders has wide
    limits, so a single NC there raises no signal.
    """
    src = ErpSource(spark, source)
    segment = norm_key("segment").alias("segment")
    # Bookings shrink to one row per step and month before any join, whatever share of them one step has.
    worked = src.company("time_entries").select("step_id", month_start("entry_ts").alias("month_start")).distinct()
    worked = worked.join(src.company("process_steps").select("step_id", "work_order_id"), "step_id").select("work_order_id", "month_start").distinct()
    lines = filter_excluded_segment(src.company("quote_lines"), config=src.config).select("quote_line_guid", segment)
    orders = src.company("work_orders").select("work_order_id", "quote_line_guid").join(lines, "quote_line_guid")
    active = worked.join(orders, "work_order_id").groupBy("segment", "month_start").agg(F.count(F.lit(1)).alias("orders"))
    opened = src.company("nonconformities").where("opened_ts IS NOT NULL").groupBy("work_order_id", month_start("opened_ts").alias("month_start"))
    ncs = opened.agg(F.count(F.lit(1)).alias("__ncs")).join(nc_commercial_context(src), "work_order_id")
    ncs = ncs.groupBy(segment, "month_start").agg(F.sum("__ncs").alias("__ncs"))
    months = active.join(ncs, ["segment", "month_start"], "left").withColumn("ncs", F.coalesce("__ncs", F.lit(0)))
    own = Window.partitionBy("segment")  # one row per month
    rated = months.withColumn("rate", F.col("ncs") / F.col("orders")).withColumn("center", F.sum("ncs").over(own) / F.sum("orders").over(own))
    spread = sigmas * F.sqrt(F.col("center") / F.col("orders"))
    limits = rated.withColumn("lower", F.greatest(F.col("center") - spread, F.lit(0.0))).withColumn("upper", F.col("center") + spread)
    signal = F.when(F.col("rate") > F.col("upper"), "above").when(F.col("rate") < F.col("lower"), "below").otherwise("none")
    return limits.select("segment", "month_start", "orders", "ncs", "rate", "center", "lower", "upper", signal.alias("signal"))


def workstation_defect_association(spark: SparkSession, source: str) -> DataFrame:
    """Per workstation and defect family: how much likelier orders that passed the workstation are to have the defect.

    ``relative_risk`` compares them with all other booked orders and
    ``chi_square`` tells how sure the difference is.
    """
    src = ErpSource(spark, source)
    booked = src.company("time_entries").select("step_id").distinct()
    steps = src.company("process_steps").join(booked, "step_id", "left_semi").select("work_order_id", "workstation").distinct()
    lines = filter_excluded_segment(src.company("quote_lines"), config=src.config).select("quote_line_guid")
    orders = src.company("work_orders").join(lines, "quote_line_guid", "left_semi").select("work_order_id")
    visits = steps.join(orders, "work_order_id", "left_semi")
    every = visits.select("work_order_id").distinct()
    defects = src.company("nonconformities").where("family IS NOT NULL").select("work_order_id", "family").distinct().join(every, "work_order_id", "left_semi")
    visits = visits.where("workstation IS NOT NULL")
    one = F.count(F.lit(1))
    # Families are a short list of names; each workstation is set against all of them.
    families = defects.groupBy("family").agg(one.alias("n")).agg(F.collect_list(F.struct("family", "n"))).scalar()
    pairs = visits.groupBy("workstation").agg(one.alias("passed")).select("workstation", "passed", F.explode(families).alias("f"))
    pairs = pairs.select("workstation", "passed", "f.family", F.col("f.n").alias("__with"))
    both = visits.join(defects, "work_order_id").groupBy("workstation", "family").agg(one.alias("__both"))
    counts = pairs.join(both, ["workstation", "family"], "left").withColumn("passed_defect", F.coalesce("__both", F.lit(0)))
    counts = counts.withColumn("other", every.agg(one).scalar() - F.col("passed")).withColumn("other_defect", F.col("__with") - F.col("passed_defect"))
    a, b, n, m = (F.col(c).cast("double") for c in ("passed_defect", "other_defect", "passed", "other"))
    totals = n * m * (a + b) * (n + m - a - b)
    return counts.select(
        "workstation", "family", "passed", "passed_defect", "other", "other_defect",
        F.try_divide(F.try_divide(a, n), F.try_divide(b, m)).alias("relative_risk"),
        F.try_divide((n + m) * (a * (m - b) - (n - a) * b) ** 2, totals).alias("chi_square"),
    )


# --- reference SQL (DuckDB) -------------------------------------------------

NC_PRODUCTION_TRACE_SQL = """WITH nc AS (SELECT nc_id, work_order_id, opened_ts FROM nonconformities WHERE company_id = 1 AND opened_ts IS NOT NULL
  AND work_order_id IN (SELECT work_order_id FROM work_orders WHERE company_id = 1)),
te AS (SELECT DISTINCT * FROM time_entries WHERE company_id = 1),
b AS (SELECT ps.work_order_id, ps.workstation, te.* FROM te JOIN process_steps ps ON ps.step_id = te.step_id AND ps.company_id = 1),
j AS (SELECT nc.nc_id, nc.work_order_id, b.entry_id, b.entry_ts, b.step_id, b.workstation, b.operator_id, b.minutes,
        coalesce(b.entry_ts <= nc.opened_ts, false) AS before, coalesce(b.entry_ts > nc.opened_ts, false) AS after
      FROM nc LEFT JOIN b ON b.work_order_id = nc.work_order_id),
l AS (SELECT DISTINCT ON (nc_id) * FROM j WHERE before ORDER BY nc_id, entry_ts DESC, entry_id DESC)
SELECT j.nc_id, j.work_order_id, any_value(l.entry_ts) AS last_entry_ts, any_value(l.step_id) AS last_step_id,
  any_value(l.workstation) AS last_workstation, any_value(l.operator_id) AS last_operator_id,
  count(*) FILTER (WHERE j.before) AS bookings_before, CAST(sum(j.minutes) FILTER (WHERE j.before) AS BIGINT) AS minutes_before,
  count(*) FILTER (WHERE j.after) AS bookings_after, CAST(sum(j.minutes) FILTER (WHERE j.after) AS BIGINT) AS minutes_after
FROM j LEFT JOIN l ON l.nc_id = j.nc_id GROUP BY j.nc_id, j.work_order_id"""

NC_RATE_CONTROL_CHART_SQL = f"""WITH fact AS ({NC_FACT_SQL}),
n AS (SELECT upper(rtrim(segment)) AS segment, CAST(date_trunc('month', opened_date) AS DATE) AS month_start, count(DISTINCT nc_id) AS k
      FROM fact GROUP BY ALL),
o AS (SELECT upper(rtrim(ql.segment)) AS segment, CAST(date_trunc('month', te.entry_ts) AS DATE) AS month_start,
        count(DISTINCT w.work_order_id) AS orders
      FROM time_entries te JOIN process_steps ps ON ps.step_id = te.step_id JOIN work_orders w ON w.work_order_id = ps.work_order_id
      JOIN quote_lines ql ON ql.quote_line_guid = w.quote_line_guid
      WHERE te.company_id = 1 AND ps.company_id = 1 AND w.company_id = 1 AND ql.company_id = 1
        AND upper(rtrim(ql.segment)) <> 'MATERIAL DE CLIENTE' GROUP BY ALL),
r AS (SELECT o.*, coalesce(n.k, 0) AS ncs FROM o LEFT JOIN n USING (segment, month_start)),
c AS (SELECT *, ncs / orders AS rate, CAST(sum(ncs) OVER s AS DOUBLE) / CAST(sum(orders) OVER s AS DOUBLE) AS center FROM r WINDOW s AS (PARTITION BY segment)),
b AS (SELECT *, greatest(center - 3 * sqrt(center / orders), 0) AS lower, center + 3 * sqrt(center / orders) AS upper FROM c)
SELECT segment, month_start, orders, ncs, rate, center, lower, upper,
  CASE WHEN rate > upper THEN 'above' WHEN rate < lower THEN 'below' ELSE 'none' END AS signal FROM b"""

WORKSTATION_DEFECT_ASSOCIATION_SQL = """WITH v AS (SELECT DISTINCT w.work_order_id AS o, ps.workstation AS s FROM work_orders w JOIN process_steps ps ON ps.work_order_id = w.work_order_id
  AND ps.company_id = 1 JOIN time_entries te ON te.step_id = ps.step_id AND te.company_id = 1 JOIN quote_lines ql ON ql.quote_line_guid = w.quote_line_guid AND ql.company_id = 1
  WHERE w.company_id = 1 AND upper(rtrim(ql.segment)) <> 'MATERIAL DE CLIENTE'),
o AS (SELECT DISTINCT o FROM v),
d AS (SELECT DISTINCT work_order_id AS o, family AS f FROM nonconformities WHERE company_id = 1 AND family IS NOT NULL AND work_order_id IN (SELECT o FROM o)),
x AS (SELECT s, f, o.o, (o.o, s) IN (SELECT (o, s) FROM v WHERE s IS NOT NULL) AS p, (o.o, f) IN (SELECT (o, f) FROM d) AS q
      FROM o, (SELECT DISTINCT s FROM v WHERE s IS NOT NULL), (SELECT DISTINCT f FROM d)),
c AS (SELECT s, f, count(*) FILTER (WHERE p) AS n, count(*) FILTER (WHERE p AND q) AS a, count(*) FILTER (WHERE NOT p) AS m, count(*) FILTER (WHERE NOT p AND q) AS b FROM x GROUP BY ALL),
e AS (SELECT *, (a + b) * n / (n + m) AS e1, (a + b) * m / (n + m) AS e2, (n + m - a - b) * n / (n + m) AS e3, (n + m - a - b) * m / (n + m) AS e4 FROM c)
SELECT s AS workstation, f AS family, n AS passed, a AS passed_defect, m AS other, b AS other_defect,
  CASE WHEN m > 0 AND b > 0 THEN (a / n) / (b / m) END AS relative_risk,
  CASE WHEN n > 0 AND m > 0 AND a + b > 0 AND n + m > a + b THEN (a - e1) ** 2 / e1 + (b - e2) ** 2 / e2 + (n - a - e3) ** 2 / e3 + (m - b - e4) ** 2 / e4 END AS chi_square
FROM e"""
