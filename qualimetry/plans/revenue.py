"""Revenue reports over the invoice fact.

Invoices reach segments and customers only through their work-order number.
Revenue is summed per (work-order number, other keys) first, then joined to
the distinct (number, group) pairs of the work-order fact: the join sees one
row per number rather than one per invoice line, and an invoice counts once
in each group its number belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualimetry.functions.dates import month_start
from qualimetry.functions.measures import cost_to_revenue, is_rework
from qualimetry.functions.text import norm_key
from qualimetry.operators.joins import join_null_safe
from qualimetry.operators.ranking import dense_ranks
from qualimetry.plans.facts import eligible_invoice_lines
from qualimetry.plans.kpis import _FACTS_SQL, _RATIO_SQL
from qualimetry.plans.model import QualityModel, model_for
from qualimetry.sources.erp import ErpSource


def revenue_by_group(model: QualityModel, link: str, keys: dict, aggs: list, how: str = "left") -> DataFrame:
    """Invoice aggregates per ``link`` group (segment or customer_id) and ``keys``.

    ``aggs`` are (name, partial Column, combine function) triples: the partial
    is computed per work-order number, the combine re-aggregates partials.
    With ``how='inner'`` rows reaching no group are left out; otherwise they
    fall into the NULL group.
    """
    inv = model.invoices_with_num()
    per_number = inv.groupBy("work_order_num", *[e.alias(k) for k, e in keys.items()]).agg(
        *[p.alias(n) for n, p, _ in aggs]
    )
    linked = per_number.join(model.work_order_groups(link), "work_order_num", how)
    return linked.groupBy(link, *keys).agg(*[combine(F.col(n)).alias(n) for n, _, combine in aggs])


def revenue_by_cfop_month(spark: SparkSession, source: str) -> DataFrame:
    """Revenue per fiscal operation code and month, cancelled and inbound parts apart."""
    inv = model_for(spark, source).invoices
    value = F.col("line_value")
    return inv.groupBy("cfop", month_start("issued_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(value).alias("revenue"),
        F.sum(F.when(F.col("cancelled"), value)).alias("cancelled_revenue"),
        F.sum(F.when(F.col("inbound"), value)).alias("inbound_revenue"),
        F.count_if(value.isNull()).alias("null_value_lines"),
    )


def returned_invoice_share_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Share of invoices that a later note references as returned, per issue month."""
    src = ErpSource(spark, source)
    refs = (
        src.company("invoice_refs").where(F.col("referenced_invoice_no").isNotNull())
        .select(F.col("referenced_invoice_no").alias("invoice_no")).distinct().withColumn("__ret", F.lit(1))
    )
    inv = src.company("invoices").join(refs, "invoice_no", "left")
    returned = F.count_if(F.col("__ret") == 1)
    return inv.groupBy(month_start("issued_ts").alias("month_start")).agg(
        F.count(F.lit(1)).alias("invoices"), returned.alias("returned"), (returned / F.count(F.lit(1))).alias("share")
    )


def invoices_without_billing_order(spark: SparkSession, source: str) -> DataFrame:
    """Invoices of the fact without an active billing order, with lines, value and inactive orders."""
    src = ErpSource(spark, source)
    fact = model_for(spark, source).invoices.where(F.col("billing_order_id").isNull())
    per = fact.groupBy("invoice_no").agg(
        F.min("issued_date").alias("issued_date"), F.count(F.lit(1)).alias("lines"), F.sum("line_value").alias("value")
    )
    inactive = (
        src.company("billing_orders").where((F.col("status") != src.config.active_billing) & F.col("invoice_no").isNotNull())
        .groupBy("invoice_no").agg(F.count(F.lit(1)).alias("inactive_orders"))
    )
    return per.join(inactive, "invoice_no", "left").select(
        "invoice_no", "issued_date", "lines", "value", F.coalesce("inactive_orders", F.lit(0)).alias("inactive_orders")
    )


def customer_revenue_rank_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Customers ranked by yearly revenue (dense ranks), with their share of the year."""
    model = model_for(spark, source)
    per = revenue_by_group(
        model, "customer_id", {"year": F.year("issued_date")},
        [
            ("revenue", F.sum(F.coalesce("line_value", F.lit(0))), F.sum),
            ("lines", F.count(F.lit(1)), F.sum),
        ],
        how="inner",
    ).where(F.col("customer_id").isNotNull())
    return dense_ranks(per, ["year"], "revenue").select(
        "year", "customer_id", F.col("revenue").cast("decimal(29,2)").alias("revenue"), "lines", "rank",
        F.try_divide(F.col("revenue").cast("double"), F.nullif("total", F.lit(0)).cast("double")).alias("share"),
    )


def revenue_running_total_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Monthly revenue with year-to-date and overall running totals, every month kept.

    The windows run over one row per month, a table bounded by the date span.
    """
    inv = model_for(spark, source).invoices
    monthly = inv.groupBy(month_start("issued_date").alias("month_start")).agg(
        F.sum(F.coalesce("line_value", F.lit(0))).alias("__rev")
    ).where(F.col("month_start").isNotNull())
    span = monthly.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    filled = months.join(monthly, "month_start", "left").withColumn("revenue", F.coalesce("__rev", F.lit(0)).cast("decimal(29,2)"))
    upto = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd = Window.partitionBy(F.year("month_start")).orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "month_start", "revenue",
        F.sum("revenue").over(ytd).cast("decimal(38,2)").alias("ytd"),
        F.sum("revenue").over(upto).cast("decimal(38,2)").alias("running"),
    )


def segment_revenue_yoy(spark: SparkSession, source: str) -> DataFrame:
    """Yearly revenue per segment with the previous year's revenue and growth, every year kept."""
    model = model_for(spark, source)
    per = revenue_by_group(
        model, "segment", {"year": F.year("issued_date")},
        [("__rev", F.sum(F.coalesce("line_value", F.lit(0))), F.sum)],
    )
    span = per.groupBy("segment").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    years = span.select("segment", F.explode(F.sequence("lo", "hi")).alias("year"))
    filled = join_null_safe(years, per, ["segment", "year"], "left").withColumn(
        "revenue", F.coalesce("__rev", F.lit(0)).cast("decimal(29,2)")
    )
    previous = F.lag("revenue").over(Window.partitionBy("segment").orderBy("year"))
    return filled.select(
        "segment", "year", "revenue", previous.alias("previous"),
    ).withColumn(
        "growth",
        F.when(F.col("previous").isNull() | (F.col("previous") == 0), F.lit(None).cast("double")).otherwise(
            F.col("revenue").cast("double") / F.col("previous").cast("double") - 1
        ),
    )


def duplicated_invoice_line_audit(spark: SparkSession, source: str) -> DataFrame:
    """Invoices whose fact rows are multiplied by the quote and work-order joins, with the inflated value."""
    src = ErpSource(spark, source)
    fact = QualityModel(src).invoices.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("line_value").alias("__fv")
    )
    base = eligible_invoice_lines(src).groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("source_rows"), F.sum(F.col("amount") + F.col("tax_amount")).alias("__sv")
    )
    return (
        fact.join(base, "invoice_no")
        .select(
            "invoice_no", "fact_rows", "source_rows", (F.col("fact_rows") - F.col("source_rows")).alias("extra_rows"),
            (F.col("__fv") - F.col("__sv")).cast("decimal(29,2)").alias("extra_value"),
        )
        .where(F.col("extra_rows") > 0)
    )


def item_revenue_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Revenue per item with its dense rank and the cumulative share of all revenue."""
    inv = model_for(spark, source).invoices
    per = inv.groupBy("item_code").agg(F.sum("line_value").cast("decimal(38,2)").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    share = F.when(F.col("revenue").isNotNull() & (F.col("total") != 0), F.col("running").cast("double") / F.col("total").cast("double"))
    return dense_ranks(per, [], "revenue").select("item_code", "revenue", "lines", "rank", share.alias("cum_share"))


def _segment_year_cost_revenue(model: QualityModel) -> DataFrame:
    nc = model.nc.groupBy(norm_key("segment").alias("segment"), F.year("opened_date").alias("year")).agg(
        F.sum("cost").alias("total_cost")
    )
    inv = revenue_by_group(model, "segment", {"year": F.year("issued_date")}, [("total_revenue", F.sum("line_value"), F.sum)])
    both = nc.unionByName(inv, allowMissingColumns=True)
    return both.groupBy("segment", "year").agg(
        F.max("total_cost").cast("decimal(28,4)").alias("total_cost"),
        F.max("total_revenue").cast("decimal(29,2)").alias("total_revenue"),
    )


def rework_cost_to_revenue_by_segment_year(spark: SparkSession, source: str) -> DataFrame:
    """Yearly NC cost as a fraction of revenue per segment."""
    df = _segment_year_cost_revenue(model_for(spark, source))
    return df.withColumn("ratio", cost_to_revenue(F.col("total_cost"), F.col("total_revenue")))


def customer_quality_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Yearly scorecard per customer: NCs, rework, cost, revenue, cost share and mean resolution days."""
    model = model_for(spark, source)
    nc = model.nc.groupBy("customer_id", F.year("opened_date").alias("year")).agg(
        F.count(F.lit(1)).alias("ncs"),
        F.count_if(is_rework()).alias("rework"),
        F.sum("cost").alias("cost"),
        F.avg("resolution_days").alias("mean_resolution_days"),
    )
    inv = revenue_by_group(model, "customer_id", {"year": F.year("issued_date")}, [("revenue", F.sum("line_value"), F.sum)])
    both = nc.unionByName(inv, allowMissingColumns=True).groupBy("customer_id", "year").agg(
        F.coalesce(F.max("ncs"), F.lit(0)).alias("ncs"),
        F.coalesce(F.max("rework"), F.lit(0)).alias("rework"),
        F.max("cost").cast("decimal(28,4)").alias("cost"),
        F.max("revenue").cast("decimal(29,2)").alias("revenue"),
        F.max("mean_resolution_days").alias("mean_resolution_days"),
    )
    share = F.when(F.col("revenue").isNull() | (F.col("revenue") == 0) | F.col("cost").isNull(), F.lit(None).cast("double")).otherwise(
        F.col("cost").cast("double") / F.col("revenue").cast("double")
    )
    return both.select("customer_id", "year", "ncs", "rework", "cost", "revenue", share.alias("cost_share"), "mean_resolution_days")


def work_order_first_entry_to_invoice(spark: SparkSession, source: str) -> DataFrame:
    """Days from a work order's first booking to its first invoice, per work-order number."""
    model = model_for(spark, source)
    first_entry = model.work_orders.where(F.col("work_order_num").isNotNull()).groupBy("work_order_num").agg(
        F.min("first_entry_date").alias("first_entry_date")
    )
    first_invoice = model.invoices_with_num().where(F.col("work_order_num").isNotNull()).groupBy("work_order_num").agg(
        F.min("issued_date").alias("first_invoice_date")
    )
    return first_entry.join(first_invoice, "work_order_num", "left").select(
        "work_order_num", "first_entry_date", "first_invoice_date",
        F.datediff("first_invoice_date", "first_entry_date").alias("days"),
    )


# --- reference SQL (DuckDB) -------------------------------------------------

_F = f"WITH {_FACTS_SQL}"
_PAIRS = (
    "(SELECT DISTINCT work_order_num, {e} AS {k} FROM wof WHERE work_order_num IS NOT NULL)"
)
_SEG_PAIRS = _PAIRS.format(e="upper(rtrim(segment))", k="segment")
_CUST_PAIRS = _PAIRS.format(e="customer_id", k="customer_id")

REVENUE_BY_CFOP_MONTH_SQL = f"""{_F}
SELECT cfop, CAST(date_trunc('month', issued_date) AS DATE) AS month_start, count(*) AS lines,
  CAST(sum(line_value) AS DECIMAL(29,2)) AS revenue,
  CAST(sum(line_value) FILTER (WHERE cancelled) AS DECIMAL(29,2)) AS cancelled_revenue,
  CAST(sum(line_value) FILTER (WHERE inbound) AS DECIMAL(29,2)) AS inbound_revenue,
  count(*) FILTER (WHERE line_value IS NULL) AS null_value_lines
FROM inv GROUP BY ALL"""

RETURNED_INVOICE_SHARE_BY_MONTH_SQL = """WITH i AS (SELECT *, invoice_no IN (SELECT referenced_invoice_no FROM invoice_refs
    WHERE company_id = 1 AND referenced_invoice_no IS NOT NULL) AS ret FROM invoices WHERE company_id = 1)
SELECT CAST(date_trunc('month', issued_ts) AS DATE) AS month_start, count(*) AS invoices,
  count(*) FILTER (WHERE ret) AS returned, count(*) FILTER (WHERE ret) / count(*) AS share
FROM i GROUP BY ALL"""

INVOICES_WITHOUT_BILLING_ORDER_SQL = f"""{_F}
SELECT invoice_no, min(issued_date) AS issued_date, count(*) AS lines, CAST(sum(line_value) AS DECIMAL(29,2)) AS value,
  (SELECT count(*) FROM billing_orders b WHERE b.company_id = 1 AND b.status <> 1
     AND b.invoice_no = inv.invoice_no) AS inactive_orders
FROM inv WHERE billing_order_id IS NULL GROUP BY invoice_no"""

CUSTOMER_REVENUE_RANK_BY_YEAR_SQL = f"""{_F},
p AS (SELECT CAST(year(inv.issued_date) AS INTEGER) AS year, p.customer_id,
        CAST(sum(coalesce(line_value, 0)) AS DECIMAL(29,2)) AS revenue, count(*) AS lines
      FROM inv JOIN {_CUST_PAIRS} p ON inv.work_order_num = p.work_order_num WHERE p.customer_id IS NOT NULL GROUP BY ALL)
SELECT year, customer_id, revenue, lines,
  CAST(dense_rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS INTEGER) AS rank,
  CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY year) AS DOUBLE), 0) AS share
FROM p"""

REVENUE_RUNNING_TOTAL_BY_MONTH_SQL = f"""{_F},
m AS (SELECT CAST(date_trunc('month', issued_date) AS DATE) AS month_start, sum(coalesce(line_value, 0)) AS rev
      FROM inv GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
        AS month_start FROM m HAVING count(*) > 0),
f AS (SELECT g.month_start, CAST(coalesce(m.rev, 0) AS DECIMAL(29,2)) AS revenue FROM g
      LEFT JOIN m ON g.month_start = m.month_start)
SELECT month_start, revenue,
  CAST(sum(revenue) OVER (PARTITION BY year(month_start) ORDER BY month_start ROWS UNBOUNDED PRECEDING)
    AS DECIMAL(38,2)) AS ytd,
  CAST(sum(revenue) OVER (ORDER BY month_start ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS running
FROM f"""

SEGMENT_REVENUE_YOY_SQL = f"""{_F},
p AS (SELECT p.segment, CAST(year(inv.issued_date) AS INTEGER) AS year, sum(coalesce(line_value, 0)) AS rev
      FROM inv LEFT JOIN {_SEG_PAIRS} p ON inv.work_order_num = p.work_order_num GROUP BY ALL),
g AS (SELECT segment, CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year FROM p GROUP BY segment),
f AS (SELECT g.segment, g.year, CAST(coalesce(p.rev, 0) AS DECIMAL(29,2)) AS revenue FROM g
      LEFT JOIN p ON g.segment IS NOT DISTINCT FROM p.segment AND g.year = p.year)
SELECT segment, year, revenue, lag(revenue) OVER (PARTITION BY segment ORDER BY year) AS previous,
  CAST(revenue AS DOUBLE) / nullif(CAST(lag(revenue) OVER (PARTITION BY segment ORDER BY year) AS DOUBLE), 0) - 1
    AS growth
FROM f"""

ITEM_REVENUE_CONCENTRATION_SQL = f"""{_F},
p AS (SELECT item_code, CAST(sum(line_value) AS DECIMAL(38,2)) AS revenue, count(*) AS lines FROM inv GROUP BY 1)
SELECT item_code, revenue, lines,
  CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank,
  CASE WHEN revenue IS NULL OR sum(revenue) OVER () = 0 THEN NULL ELSE
    CAST(sum(revenue) OVER (ORDER BY revenue DESC NULLS LAST RANGE UNBOUNDED PRECEDING) AS DOUBLE)
      / CAST(sum(revenue) OVER () AS DOUBLE) END AS cum_share
FROM p"""

REWORK_COST_TO_REVENUE_BY_SEGMENT_YEAR_SQL = f"""{_F},
n AS (SELECT upper(rtrim(segment)) AS segment, CAST(year(opened_date) AS INTEGER) AS year, sum(cost) AS cost
      FROM nc GROUP BY ALL),
i AS (SELECT p.segment, CAST(year(inv.issued_date) AS INTEGER) AS year, sum(line_value) AS revenue
      FROM inv LEFT JOIN {_SEG_PAIRS} p ON inv.work_order_num = p.work_order_num GROUP BY ALL),
k AS (SELECT segment, year FROM n UNION SELECT segment, year FROM i),
m AS (SELECT k.segment, k.year, n.cost, i.revenue FROM k
      LEFT JOIN n ON n.segment IS NOT DISTINCT FROM k.segment AND n.year IS NOT DISTINCT FROM k.year
      LEFT JOIN i ON i.segment IS NOT DISTINCT FROM k.segment AND i.year IS NOT DISTINCT FROM k.year)
SELECT segment, year, CAST(cost AS DECIMAL(28,4)) AS total_cost, CAST(revenue AS DECIMAL(29,2)) AS total_revenue,
  {_RATIO_SQL} AS ratio FROM m"""

CUSTOMER_QUALITY_SCORECARD_SQL = f"""{_F},
n AS (SELECT customer_id, CAST(year(opened_date) AS INTEGER) AS year, count(*) AS ncs,
        count(*) FILTER (WHERE cost IS NOT NULL AND cost <> 0) AS rework, sum(cost) AS cost,
        avg(resolution_days) AS mrd FROM nc GROUP BY ALL),
i AS (SELECT p.customer_id, CAST(year(inv.issued_date) AS INTEGER) AS year, sum(line_value) AS revenue
      FROM inv LEFT JOIN {_CUST_PAIRS} p ON inv.work_order_num = p.work_order_num GROUP BY ALL),
k AS (SELECT customer_id, year FROM n UNION SELECT customer_id, year FROM i)
SELECT k.customer_id, k.year, coalesce(n.ncs, 0) AS ncs, coalesce(n.rework, 0) AS rework,
  CAST(n.cost AS DECIMAL(28,4)) AS cost, CAST(i.revenue AS DECIMAL(29,2)) AS revenue,
  CAST(n.cost AS DOUBLE) / nullif(CAST(i.revenue AS DOUBLE), 0) AS cost_share, n.mrd AS mean_resolution_days
FROM k LEFT JOIN n ON n.customer_id IS NOT DISTINCT FROM k.customer_id AND n.year IS NOT DISTINCT FROM k.year
LEFT JOIN i ON i.customer_id IS NOT DISTINCT FROM k.customer_id AND i.year IS NOT DISTINCT FROM k.year"""

WORK_ORDER_FIRST_ENTRY_TO_INVOICE_SQL = f"""{_F},
e AS (SELECT work_order_num, min(first_entry_date) AS first_entry_date FROM wof
      WHERE work_order_num IS NOT NULL GROUP BY 1),
v AS (SELECT work_order_num, min(issued_date) AS first_invoice_date FROM inv
      WHERE work_order_num IS NOT NULL GROUP BY 1)
SELECT e.work_order_num, e.first_entry_date, v.first_invoice_date,
  CAST(v.first_invoice_date - e.first_entry_date AS INTEGER) AS days
FROM e LEFT JOIN v ON e.work_order_num = v.work_order_num"""

DUPLICATED_INVOICE_LINE_AUDIT_SQL = f"""{_F},
src AS (SELECT il.invoice_no, il.amount + il.tax_amount AS v FROM invoice_lines il
  JOIN invoices h ON il.invoice_no = h.invoice_no AND h.company_id = 1 AND rtrim(h.payment_terms) <> ''
    AND h.invoice_no NOT IN (SELECT referenced_invoice_no FROM invoice_refs WHERE company_id = 1)
  WHERE il.company_id = 1 AND il.item_code IN (SELECT item_code FROM work_orders WHERE company_id = 1)),
s AS (SELECT invoice_no, count(*) AS source_rows, sum(v) AS sv FROM src GROUP BY 1),
f AS (SELECT invoice_no, count(*) AS fact_rows, sum(line_value) AS fv FROM inv GROUP BY 1)
SELECT f.invoice_no, f.fact_rows, s.source_rows, f.fact_rows - s.source_rows AS extra_rows,
  CAST(f.fv - s.sv AS DECIMAL(29,2)) AS extra_value
FROM f JOIN s ON f.invoice_no = s.invoice_no WHERE f.fact_rows > s.source_rows"""


def segment_quality_cost_trend(spark: SparkSession, source: str, months: int = 12) -> DataFrame:
    """Per segment and month: NC cost, revenue and their rolling ``months``-month sums and ratio.

    NC cost counts by opening month, revenue by issue month through the
    work-order pairs (NULL segment when no work order matches). Every month
    between a segment's first and last month with cost or revenue is kept;
    the rolling window runs over one row per segment and month.
    """
    model = model_for(spark, source)
    nc = model.nc.groupBy(norm_key("segment").alias("segment"), month_start("opened_date").alias("month_start")).agg(
        F.sum("cost").alias("nc_cost")
    )
    inv = revenue_by_group(
        model, "segment", {"month_start": month_start("issued_date")}, [("revenue", F.sum("line_value"), F.sum)]
    )
    both = nc.unionByName(inv, allowMissingColumns=True).where(F.col("month_start").isNotNull()).groupBy(
        "segment", "month_start"
    ).agg(F.max("nc_cost").alias("nc_cost"), F.max("revenue").alias("revenue"))
    span = both.groupBy("segment").agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    grid = span.select("segment", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    filled = join_null_safe(grid, both, ["segment", "month_start"], "left").withColumn(
        "__idx", F.year("month_start") * 12 + F.month("month_start")
    )
    w = Window.partitionBy("segment").orderBy("__idx").rangeBetween(-(months - 1), 0)
    rolling_cost = F.sum("nc_cost").over(w)
    rolling_revenue = F.sum("revenue").over(w)
    return filled.select(
        "segment", "month_start",
        F.col("nc_cost").cast("decimal(28,4)").alias("nc_cost"),
        F.col("revenue").cast("decimal(29,2)").alias("revenue"),
        rolling_cost.cast("decimal(38,4)").alias("rolling_cost"),
        rolling_revenue.cast("decimal(38,2)").alias("rolling_revenue"),
        cost_to_revenue(rolling_cost, rolling_revenue).alias("rolling_ratio"),
    )


SEGMENT_QUALITY_COST_TREND_SQL = f"""{_F},
n AS (SELECT upper(rtrim(segment)) AS segment, CAST(date_trunc('month', opened_date) AS DATE) AS month_start,
        sum(cost) AS nc_cost FROM nc GROUP BY ALL),
i AS (SELECT p.segment, CAST(date_trunc('month', inv.issued_date) AS DATE) AS month_start, sum(line_value) AS revenue
      FROM inv LEFT JOIN {_SEG_PAIRS} p ON inv.work_order_num = p.work_order_num GROUP BY ALL),
k AS (SELECT segment, month_start FROM n WHERE month_start IS NOT NULL
      UNION SELECT segment, month_start FROM i WHERE month_start IS NOT NULL),
g AS (SELECT segment, CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
        AS month_start FROM k GROUP BY segment),
f AS (SELECT g.segment, g.month_start, n.nc_cost, i.revenue FROM g
      LEFT JOIN n ON n.segment IS NOT DISTINCT FROM g.segment AND n.month_start = g.month_start
      LEFT JOIN i ON i.segment IS NOT DISTINCT FROM g.segment AND i.month_start = g.month_start),
w AS (SELECT *, sum(nc_cost) OVER x AS cost, sum(revenue) OVER x AS revenue_r FROM f
      WINDOW x AS (PARTITION BY segment ORDER BY month_start ROWS 11 PRECEDING))
SELECT segment, month_start, CAST(nc_cost AS DECIMAL(28,4)) AS nc_cost, CAST(revenue AS DECIMAL(29,2)) AS revenue,
  CAST(cost AS DECIMAL(38,4)) AS rolling_cost, CAST(revenue_r AS DECIMAL(38,2)) AS rolling_revenue,
  CASE WHEN cost IS NULL THEN 0.0
    WHEN revenue_r IS NULL OR revenue_r = 0 THEN
      CASE WHEN cost > 0 THEN CAST('Infinity' AS DOUBLE) WHEN cost < 0 THEN CAST('-Infinity' AS DOUBLE)
           ELSE CAST('NaN' AS DOUBLE) END
    ELSE CAST(cost AS DOUBLE) / CAST(revenue_r AS DOUBLE) END AS rolling_ratio
FROM w"""


def customer_cost_of_quality_trend(spark: SparkSession, source: str) -> DataFrame:
    """Per customer and quarter: NC cost, revenue, their ratio and the change in cost since the previous quarter.

    NC cost counts by opening quarter, revenue by issue quarter through the
    work-order (number, customer) pairs, NULL customer when none matches.
    Every quarter between a customer's first and last one is kept; missing
    cost counts 0 in the change, which is NULL in the first quarter.
    """
    model = model_for(spark, source)
    nc = model.nc.groupBy("customer_id", F.trunc("opened_date", "quarter").alias("quarter_start")).agg(
        F.sum("cost").alias("cost")
    )
    inv = revenue_by_group(
        model, "customer_id", {"quarter_start": F.trunc("issued_date", "quarter")}, [("revenue", F.sum("line_value"), F.sum)]
    )
    both = nc.unionByName(inv, allowMissingColumns=True).where(F.col("quarter_start").isNotNull()).groupBy(
        "customer_id", "quarter_start"
    ).agg(F.max("cost").alias("cost"), F.max("revenue").alias("revenue"))
    span = both.groupBy("customer_id").agg(F.min("quarter_start").alias("lo"), F.max("quarter_start").alias("hi"))
    grid = span.select("customer_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 3 MONTH"))).alias("quarter_start"))
    filled = join_null_safe(grid, both, ["customer_id", "quarter_start"], "left")
    previous = F.lag(F.coalesce("cost", F.lit(0))).over(Window.partitionBy("customer_id").orderBy("quarter_start"))
    return filled.select(
        "customer_id", "quarter_start",
        F.col("cost").cast("decimal(28,4)").alias("cost"),
        F.col("revenue").cast("decimal(29,2)").alias("revenue"),
        cost_to_revenue(F.col("cost"), F.col("revenue")).alias("ratio"),
        (F.coalesce("cost", F.lit(0)) - previous).cast("decimal(29,4)").alias("cost_change"),
    )


CUSTOMER_COST_OF_QUALITY_TREND_SQL = f"""{_F},
n AS (SELECT customer_id, CAST(date_trunc('quarter', opened_date) AS DATE) AS quarter_start, sum(cost) AS cost
      FROM nc GROUP BY ALL),
i AS (SELECT p.customer_id, CAST(date_trunc('quarter', inv.issued_date) AS DATE) AS quarter_start,
        sum(line_value) AS revenue
      FROM inv LEFT JOIN {_CUST_PAIRS} p ON inv.work_order_num = p.work_order_num GROUP BY ALL),
k AS (SELECT customer_id, quarter_start FROM n WHERE quarter_start IS NOT NULL
      UNION SELECT customer_id, quarter_start FROM i WHERE quarter_start IS NOT NULL),
g AS (SELECT customer_id, CAST(unnest(generate_series(min(quarter_start), max(quarter_start), INTERVAL 3 MONTH))
        AS DATE) AS quarter_start FROM k GROUP BY customer_id),
f AS (SELECT g.customer_id, g.quarter_start, n.cost, i.revenue FROM g
      LEFT JOIN n ON n.customer_id IS NOT DISTINCT FROM g.customer_id AND n.quarter_start = g.quarter_start
      LEFT JOIN i ON i.customer_id IS NOT DISTINCT FROM g.customer_id AND i.quarter_start = g.quarter_start)
SELECT customer_id, quarter_start, CAST(cost AS DECIMAL(28,4)) AS cost, CAST(revenue AS DECIMAL(29,2)) AS revenue,
  {_RATIO_SQL} AS ratio,
  CAST(coalesce(cost, 0) - lag(coalesce(cost, 0)) OVER (PARTITION BY customer_id ORDER BY quarter_start)
    AS DECIMAL(29,4)) AS cost_change
FROM f"""
