"""Dashboard measures under the segment and period filters, in total and per group.

The dashboard filters by project segment and by period; each fact is
restricted on its own date, and closed NCs are counted on their closing date.
Invoices carry no segment or customer: revenue reaches them through the
work-order number, via distinct (number, group) pairs of the work-order fact.
Facts are aggregated separately and the partials combined, so NC rows are
never joined to invoice rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.functions.dates import month_start
from qualimetry.functions.measures import (
    closed_partials,
    combine_partials,
    finish_measures,
    is_rework,
    nc_partials,
    revenue_partials,
)
from qualimetry.functions.text import norm_key, parse_int_text
from qualimetry.operators.filters import filter_period, filter_segments
from qualimetry.plans.dimensions import fact_date_bounds
from qualimetry.plans.facts import INVOICE_FACT_SQL, NC_FACT_SQL, WORK_ORDER_FACT_SQL, _sql_int
from qualimetry.plans.model import QualityModel, model_for

DEFAULT_SEGMENTS = ("CALDEIRARIA PESADA", "USINAGEM")
DEFAULT_PERIOD = (dt.date(2023, 1, 1), dt.date(2023, 12, 31))


# --- slices ---------------------------------------------------------------


def segment_slice(model: QualityModel, segments: Sequence[str]) -> dict[str, DataFrame]:
    """The three facts restricted to ``segments``.

    NC and work-order rows match on their own segment. An invoice row is kept
    once when its work-order number belongs to a kept work-order row (a semi
    join, so several matching work orders do not repeat it).
    """
    nc = filter_segments(model.nc, segments)
    wo = filter_segments(model.work_orders, segments)
    kept_numbers = wo.where(F.col("work_order_num").isNotNull()).select("work_order_num")
    inv = model.invoices_with_num().join(kept_numbers, "work_order_num", "left_semi").drop("work_order_num")
    return {"nonconformities": nc, "work_orders": wo, "invoice_lines": inv}


def period_slice(
    facts: dict[str, DataFrame], start, end, nc_date: str = "opened"
) -> dict[str, DataFrame]:
    """The facts restricted to an inclusive date range on each one's own date."""
    if nc_date not in ("opened", "closed"):
        raise ValueError("nc_date must be 'opened' or 'closed'")
    return {
        "nonconformities": filter_period(facts["nonconformities"], f"{nc_date}_date", start, end),
        "work_orders": filter_period(facts["work_orders"], "first_entry_date", start, end),
        "invoice_lines": filter_period(facts["invoice_lines"], "issued_date", start, end),
    }


def slice_report(facts: dict[str, DataFrame]) -> DataFrame:
    """Rows and total per fact: cost for NCs, revenue for invoices, NULL for work orders."""
    parts = [
        facts["nonconformities"].agg(
            F.lit("nonconformities").alias("fact"), F.count(F.lit(1)).alias("rows"),
            F.sum("cost").cast("decimal(38,4)").alias("total"),
        ),
        facts["work_orders"].agg(
            F.lit("work_orders").alias("fact"), F.count(F.lit(1)).alias("rows"),
            F.lit(None).cast("decimal(38,4)").alias("total"),
        ),
        facts["invoice_lines"].agg(
            F.lit("invoice_lines").alias("fact"), F.count(F.lit(1)).alias("rows"),
            F.sum("line_value").cast("decimal(38,4)").alias("total"),
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _all_facts(model: QualityModel) -> dict[str, DataFrame]:
    return {"nonconformities": model.nc, "work_orders": model.work_orders, "invoice_lines": model.invoices}


def slice_by_segment(spark: SparkSession, source: str, segments: Sequence[str] = DEFAULT_SEGMENTS) -> DataFrame:
    """Row counts and totals of the three facts restricted to project segments."""
    return slice_report(segment_slice(model_for(spark, source), segments))


def slice_by_period(
    spark: SparkSession, source: str, start=DEFAULT_PERIOD[0], end=DEFAULT_PERIOD[1], nc_date: str = "opened"
) -> DataFrame:
    """Row counts and totals of the three facts restricted to a date range."""
    return slice_report(period_slice(_all_facts(model_for(spark, source)), start, end, nc_date))


# --- measure sets -----------------------------------------------------------


def measure_sets(
    model: QualityModel, segments: Sequence[str] | None = None, period: tuple | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The N, C and I row sets of the measures under optional filters.

    N: NC rows in the segments, opened in the period. C: NC rows in the
    segments, closed in the period (all of them without a period). I:
    invoice rows reaching the segments through work orders, issued in the
    period. The invoice rows carry ``work_order_num``.
    """
    n, c, inv = model.nc, model.nc, model.invoices
    if period is not None:
        n, c, inv = model.nc_opened(*period), filter_period(model.nc, "closed_date", *period), model.invoices_issued(*period)
    inv = inv.withColumn("work_order_num", parse_int_text("work_order_no"))
    if segments is not None:
        inv = inv.join(model.work_order_groups("segment", segments).select("work_order_num"), "work_order_num", "left_semi")
        n = filter_segments(n, segments)
        c = n if period is None else filter_segments(c, segments)
    return n, c, inv


def measures_by(
    model: QualityModel,
    n: DataFrame,
    c: DataFrame,
    i: DataFrame,
    nc_keys: dict,
    closed_keys: dict,
    invoice_keys: dict,
    link: str | None = None,
    segments: Sequence[str] | None = None,
) -> DataFrame:
    """Measures per group. ``*_keys`` map output key names to Column expressions per set.

    With ``link`` ('segment' or 'customer_id'), that key of the invoice set is
    taken from the work-order fact: invoice revenue is first summed per
    work-order number (and the other keys), then joined to the distinct
    (number, link) pairs, so the join sees one row per number, not per line.
    ``segments`` are those that the row sets were restricted to.
    """
    keys = list(nc_keys)
    same_rows = c is n and {k: str(e) for k, e in closed_keys.items()} == {k: str(e) for k, e in nc_keys.items()}
    if same_rows:
        # N and C are the same rows under the same keys: one pass gives both.
        parts = [n.groupBy(*[e.alias(k) for k, e in nc_keys.items()]).agg(*nc_partials(), *closed_partials())]
    else:
        parts = [
            n.groupBy(*[e.alias(k) for k, e in nc_keys.items()]).agg(*nc_partials()),
            c.groupBy(*[e.alias(k) for k, e in closed_keys.items()]).agg(*closed_partials()),
        ]
    if link is None:
        parts.append(i.groupBy(*[e.alias(k) for k, e in invoice_keys.items()]).agg(*revenue_partials()))
    else:
        other = {k: e for k, e in invoice_keys.items() if k != link}
        per_number = i.groupBy(F.col("work_order_num"), *[e.alias(k) for k, e in other.items()]).agg(
            F.sum("line_value").alias("__revenue")
        )
        linked = per_number.join(model.work_order_groups(link, segments), "work_order_num", "left")
        parts.append(linked.groupBy(*keys).agg(F.sum("__revenue").cast("decimal(29,2)").alias("__revenue")))
    return finish_measures(combine_partials(parts, keys), keys)


def kpi_summary_df(model: QualityModel, segments=None, period=None) -> DataFrame:
    n, c, i = measure_sets(model, segments, period)
    return measures_by(model, n, c, i, {}, {}, {})


def kpi_summary(spark: SparkSession, source: str, segments=None, period=None) -> DataFrame:
    """All twelve measures in one row, optionally under segment and period filters."""
    return kpi_summary_df(model_for(spark, source), segments, period)


def kpi_by_segment(spark: SparkSession, source: str, segments=None, period=None) -> DataFrame:
    """The twelve measures per project segment (upper case, trailing spaces removed)."""
    model = model_for(spark, source)
    n, c, i = measure_sets(model, segments, period)
    seg = {"segment": norm_key("segment")}
    return measures_by(model, n, c, i, seg, seg, {"segment": F.lit(None)}, link="segment", segments=segments)


def kpi_by_customer(spark: SparkSession, source: str, segments=None, period=None) -> DataFrame:
    """The twelve measures per customer id."""
    model = model_for(spark, source)
    n, c, i = measure_sets(model, segments, period)
    cust = {"customer_id": F.col("customer_id")}
    return measures_by(model, n, c, i, cust, cust, {"customer_id": F.lit(None)}, link="customer_id", segments=segments)


def kpi_by_month(spark: SparkSession, source: str, segments=None, period=None) -> DataFrame:
    """The twelve measures per calendar month, each fact on its own date."""
    model = model_for(spark, source)
    n, c, i = measure_sets(model, segments, period)
    return measures_by(
        model, n, c, i,
        {"month_start": month_start("opened_date")},
        {"month_start": month_start("closed_date")},
        {"month_start": month_start("issued_date")},
    )


def kpi_by_segment_month(spark: SparkSession, source: str, segments=None, period=None) -> DataFrame:
    """The twelve measures per (segment, month), as the dashboard shows them under both filters."""
    model = model_for(spark, source)
    n, c, i = measure_sets(model, segments, period)
    return measures_by(
        model, n, c, i,
        {"segment": norm_key("segment"), "month_start": month_start("opened_date")},
        {"segment": norm_key("segment"), "month_start": month_start("closed_date")},
        {"segment": F.lit(None), "month_start": month_start("issued_date")},
        link="segment", segments=segments,
    )


def kpi_by_customer_month(spark: SparkSession, source: str, segments=None, period=None) -> DataFrame:
    """The twelve measures per (customer id, month): the customer drill-down under the period filter.

    Months follow each set's own date (opening, closing, issue); revenue
    reaches customers through the work-order fact's (number, customer) pairs.
    """
    model = model_for(spark, source)
    n, c, i = measure_sets(model, segments, period)
    return measures_by(
        model, n, c, i,
        {"customer_id": F.col("customer_id"), "month_start": month_start("opened_date")},
        {"customer_id": F.col("customer_id"), "month_start": month_start("closed_date")},
        {"customer_id": F.lit(None), "month_start": month_start("issued_date")},
        link="customer_id", segments=segments,
    )


# --- NC-only summaries ------------------------------------------------------


def segment_nc_2023(spark: SparkSession, source: str) -> DataFrame:
    """Per segment: NCs opened in 2023, how many of them are still open, and their cost."""
    nc = filter_period(model_for(spark, source).nc, "opened_date", dt.date(2023, 1, 1), dt.date(2023, 12, 31))
    return nc.groupBy(norm_key("segment").alias("segment")).agg(
        F.count(F.lit(1)).alias("opened_2023"),
        F.count_if(F.col("concluded") == F.lit(0)).alias("still_open"),
        F.sum("cost").cast("decimal(28,4)").alias("cost"),
    )


def kpi_rollup_segment_customer(spark: SparkSession, source: str) -> DataFrame:
    """NC counts, cost, rework and open counts per segment and customer, with subtotals and a total."""
    nc = model_for(spark, source).nc.withColumn("segment", norm_key("segment"))
    aggs = [
        F.count(F.lit(1)).alias("nc_count"),
        F.sum("cost").cast("decimal(28,4)").alias("total_cost"),
        F.count_if(is_rework()).alias("rework_count"),
        F.count_if(F.col("concluded") == F.lit(0)).alias("open_count"),
    ]
    levels = (
        nc.rollup("segment", "customer_id")
        .agg(*aggs, F.grouping_id().alias("__gid"))
        .where(F.col("__gid") < 3)
        .select(
            F.when(F.col("__gid") == 0, F.lit("segment_customer")).otherwise(F.lit("segment")).alias("level"),
            "segment", "customer_id", "nc_count", "total_cost", "rework_count", "open_count",
        )
    )
    # The grand total is a plain aggregate, so it exists even over an empty fact.
    total = nc.agg(*aggs).select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("segment"),
        F.lit(None).cast("bigint").alias("customer_id"), "nc_count", "total_cost", "rework_count", "open_count",
    )
    return levels.unionByName(total)


def opened_closed_series_df(
    model: QualityModel, grain: str = "month", segments: Sequence[str] | None = None, period: tuple | None = None
) -> DataFrame:
    """Counts of NCs opened and closed per ``grain``: 'day', 'month', 'quarter' or 'year'.

    Every step of the ``period`` (both ends included), or else of the
    calendar's whole span, has a row whose ``month_start`` is its first day; a
    count is NULL when no NC fell in it. ``segments`` restricts the NCs.
    """
    if grain not in ("day", "month", "quarter", "year"):
        raise ValueError("grain must be day, month, quarter or year")
    step = {"day": "1 DAY", "month": "1 MONTH", "quarter": "3 MONTH", "year": "1 YEAR"}[grain]
    first_day = lambda c: F.col(c) if grain == "day" else F.trunc(c, grain)
    opened, closed, _ = measure_sets(model, segments, period)
    if period is None:
        bounds = fact_date_bounds(model).where(F.col("lo").isNotNull())
    else:
        bounds = model.spark.range(1).select(*[F.lit(d).cast("date").alias(n) for n, d in zip(("lo", "hi"), period)])
    out = bounds.select(F.explode(F.sequence(first_day("lo"), first_day("hi"), F.expr(f"INTERVAL {step}"))).alias("month_start"))
    for name, ncs in (("opened", opened), ("closed", closed)):
        counts = ncs.where(F.col(f"{name}_date").isNotNull()).groupBy(first_day(f"{name}_date").alias("month_start"))
        out = out.join(counts.agg(F.count(F.lit(1)).alias(f"{name}_count")), "month_start", "left")
    return out


def opened_closed_series(spark: SparkSession, source: str, grain: str = "month", segments=None, period=None) -> DataFrame:
    """Series of NCs opened and closed, every month (or other grain) kept, optionally under both filters."""
    return opened_closed_series_df(model_for(spark, source), grain, segments, period)


# --- reference SQL (DuckDB) -------------------------------------------------

_FACTS_SQL = f"""nc AS ({NC_FACT_SQL}),
wof AS ({WORK_ORDER_FACT_SQL}),
inv AS (SELECT *, {_sql_int('work_order_no', '0')} AS work_order_num FROM ({INVOICE_FACT_SQL}))"""

_RATIO_SQL = """CASE WHEN cost IS NULL THEN 0.0
  WHEN revenue IS NULL OR revenue = 0 THEN
    CASE WHEN cost > 0 THEN CAST('Infinity' AS DOUBLE) WHEN cost < 0 THEN CAST('-Infinity' AS DOUBLE)
         ELSE CAST('NaN' AS DOUBLE) END
  ELSE CAST(cost AS DOUBLE) / CAST(revenue AS DOUBLE) END"""


def _measures_sql(keys: list[tuple[str, str, str, str]], link: str | None = None) -> str:
    """Measures per key; ``keys`` holds (name, N expression, C expression, I expression)."""
    names = [k[0] for k in keys]

    def sel(i):
        return ", ".join(f"{k[i]} AS {k[0]}" for k in keys)

    def grp():
        return "GROUP BY ALL" if names else ""

    inv_from = "inv"
    if link:
        link_expr = "upper(rtrim(segment))" if link == "segment" else link
        inv_from = (
            f"(SELECT inv.*, p.{link} AS linked_{link} FROM inv LEFT JOIN "
            f"(SELECT DISTINCT work_order_num, {link_expr} AS {link} FROM wof WHERE work_order_num IS NOT NULL) p "
            f"ON inv.work_order_num = p.work_order_num)"
        )
    n_sel, c_sel, i_sel = (sel(1) + ", ") if keys else "", (sel(2) + ", ") if keys else "", (sel(3) + ", ") if keys else ""
    gut = "methodology = 'GUT' AND concluded = 1"
    body = f"""WITH {_FACTS_SQL},
n AS (SELECT {n_sel} count(*) AS n, sum(cost) AS cost,
  count(*) FILTER (WHERE cost IS NOT NULL AND cost <> 0) AS rework,
  avg(score1) FILTER (WHERE {gut}) AS sev, avg(score2) FILTER (WHERE {gut}) AS urg,
  avg(score3) FILTER (WHERE {gut}) AS trend, count(*) FILTER (WHERE concluded = 0) AS open
  FROM nc {grp()}),
c AS (SELECT {c_sel} count(*) AS closed FROM nc {grp()}),
i AS (SELECT {i_sel} sum(line_value) AS revenue FROM {inv_from} {grp()})"""
    if names:
        cols = ", ".join(names)

        def on(t):
            return " AND ".join(f"{t}.{k} IS NOT DISTINCT FROM keys.{k}" for k in names)

        body += f""",
keys AS (SELECT {cols} FROM n UNION SELECT {cols} FROM c UNION SELECT {cols} FROM i),
m AS (SELECT {', '.join('keys.' + k for k in names)}, n.n, n.cost, n.rework, n.sev, n.urg, n.trend, n.open,
  c.closed, i.revenue FROM keys LEFT JOIN n ON {on('n')} LEFT JOIN c ON {on('c')} LEFT JOIN i ON {on('i')})"""
    else:
        body += """,
m AS (SELECT * FROM n, c, i)"""
    return body + f"""
SELECT {''.join(k + ', ' for k in names)}CAST(nullif(n, 0) AS BIGINT) AS nc_count,
  CAST(coalesce(n, 0) AS BIGINT) AS nc_count_card,
  CAST(cost AS DECIMAL(28,4)) AS total_cost, CAST(revenue AS DECIMAL(29,2)) AS total_revenue,
  CAST(nullif(rework, 0) AS BIGINT) AS rework_count,
  {_RATIO_SQL} AS rework_cost_to_revenue,
  coalesce(CAST(nullif(rework, 0) AS DOUBLE) / nullif(n, 0), 0.0) AS rework_share,
  coalesce(sev, 0.0) AS avg_severity, coalesce(urg, 0.0) AS avg_urgency, coalesce(trend, 0.0) AS avg_trend,
  CAST(coalesce(open, 0) AS BIGINT) AS open_count, CAST(nullif(closed, 0) AS BIGINT) AS closed_count
FROM m"""


def _month(c: str) -> str:
    return f"CAST(date_trunc('month', {c}) AS DATE)"


KPI_SUMMARY_SQL = _measures_sql([])
KPI_BY_SEGMENT_SQL = _measures_sql(
    [("segment", "upper(rtrim(segment))", "upper(rtrim(segment))", "linked_segment")], link="segment"
)
KPI_BY_CUSTOMER_SQL = _measures_sql(
    [("customer_id", "customer_id", "customer_id", "linked_customer_id")], link="customer_id"
)
KPI_BY_MONTH_SQL = _measures_sql(
    [("month_start", _month("opened_date"), _month("closed_date"), _month("issued_date"))]
)
KPI_BY_CUSTOMER_MONTH_SQL = _measures_sql(
    [
        ("customer_id", "customer_id", "customer_id", "linked_customer_id"),
        ("month_start", _month("opened_date"), _month("closed_date"), _month("issued_date")),
    ],
    link="customer_id",
)
KPI_BY_SEGMENT_MONTH_SQL = _measures_sql(
    [
        ("segment", "upper(rtrim(segment))", "upper(rtrim(segment))", "linked_segment"),
        ("month_start", _month("opened_date"), _month("closed_date"), _month("issued_date")),
    ],
    link="segment",
)

SEGMENT_NC_2023_SQL = f"""WITH nc AS ({NC_FACT_SQL})
SELECT upper(rtrim(segment)) AS segment, count(*) AS opened_2023,
  count(*) FILTER (WHERE concluded = 0) AS still_open, CAST(sum(cost) AS DECIMAL(28,4)) AS cost
FROM nc WHERE opened_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
GROUP BY 1"""

KPI_ROLLUP_SEGMENT_CUSTOMER_SQL = f"""WITH nc AS (SELECT *, upper(rtrim(segment)) AS seg FROM ({NC_FACT_SQL}))
SELECT 'segment_customer' AS level, seg AS segment, customer_id, count(*) AS nc_count,
  CAST(sum(cost) AS DECIMAL(28,4)) AS total_cost,
  count(*) FILTER (WHERE cost IS NOT NULL AND cost <> 0) AS rework_count,
  count(*) FILTER (WHERE concluded = 0) AS open_count
FROM nc GROUP BY seg, customer_id
UNION ALL
SELECT 'segment', seg, CAST(NULL AS BIGINT), count(*), CAST(sum(cost) AS DECIMAL(28,4)),
  count(*) FILTER (WHERE cost IS NOT NULL AND cost <> 0), count(*) FILTER (WHERE concluded = 0)
FROM nc GROUP BY seg
UNION ALL
SELECT 'total', CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), count(*), CAST(sum(cost) AS DECIMAL(28,4)),
  count(*) FILTER (WHERE cost IS NOT NULL AND cost <> 0), count(*) FILTER (WHERE concluded = 0)
FROM nc"""

_BOUNDS_SQL = """bounds AS (
  SELECT min(lo) AS lo, max(hi) AS hi FROM (
    SELECT least(opened_date, closed_date) AS lo, greatest(opened_date, closed_date) AS hi FROM nc
    UNION ALL SELECT issued_date, issued_date FROM inv
    UNION ALL SELECT first_entry_date, first_entry_date FROM wof))"""

DIM_CALENDAR_SQL = f"""WITH {_FACTS_SQL}, {_BOUNDS_SQL},
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
         WHERE lo IS NOT NULL)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  CAST(date_trunc('month', date) AS DATE) AS month_start, CAST(quarter(date) AS INTEGER) AS quarter
FROM days"""

OPENED_CLOSED_SERIES_SQL = f"""WITH {_FACTS_SQL}, {_BOUNDS_SQL},
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
           INTERVAL 1 MONTH)) AS DATE) AS month_start FROM bounds WHERE lo IS NOT NULL),
o AS (SELECT {_month('opened_date')} AS m, count(*) AS k FROM nc WHERE opened_date IS NOT NULL GROUP BY 1),
c AS (SELECT {_month('closed_date')} AS m, count(*) AS k FROM nc WHERE closed_date IS NOT NULL GROUP BY 1)
SELECT months.month_start, o.k AS opened_count, c.k AS closed_count
FROM months LEFT JOIN o ON o.m = months.month_start LEFT JOIN c ON c.m = months.month_start"""

_SLICE_TAIL = """SELECT 'nonconformities' AS fact, count(*) AS rows, CAST(sum(cost) AS DECIMAL(38,4)) AS total FROM snc
UNION ALL SELECT 'work_orders', count(*), CAST(NULL AS DECIMAL(38,4)) FROM swo
UNION ALL SELECT 'invoice_lines', count(*), CAST(sum(line_value) AS DECIMAL(38,4)) FROM sinv"""

SLICE_BY_SEGMENT_SQL = f"""WITH {_FACTS_SQL},
snc AS (SELECT * FROM nc WHERE upper(rtrim(segment)) IN ('CALDEIRARIA PESADA', 'USINAGEM')),
swo AS (SELECT * FROM wof WHERE upper(rtrim(segment)) IN ('CALDEIRARIA PESADA', 'USINAGEM')),
sinv AS (SELECT * FROM inv WHERE work_order_num IN (SELECT work_order_num FROM swo))
{_SLICE_TAIL}"""

SLICE_BY_PERIOD_SQL = f"""WITH {_FACTS_SQL},
snc AS (SELECT * FROM nc WHERE opened_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'),
swo AS (SELECT * FROM wof WHERE first_entry_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'),
sinv AS (SELECT * FROM inv WHERE issued_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31')
{_SLICE_TAIL}"""
