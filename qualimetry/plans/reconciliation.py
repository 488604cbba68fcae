"""Accounts for every source row of the three facts: it reaches its fact, or one rule dropped it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.functions.text import is_production_order, norm_key, parse_cost
from qualimetry.plans.facts import _sql_cost
from qualimetry.sources.erp import ErpSource

KEPT = "kept"
#: The rules of each fact in the order in which they are applied; a row counts under the first that drops it.
OUTCOMES = {
    "invoice_lines": ("no_invoice", "no_payment_terms", "returned", "not_produced", KEPT),
    "nonconformities": ("no_work_order", "no_quote_line", "no_segment", "customer_material", KEPT),
    "work_orders": ("structural", "no_quote_line", "no_segment", "customer_material", "no_quote", "no_booking", KEPT),
}


def _first(**rules: Column) -> Column:
    """Name of the first rule that holds, else 'kept'."""
    names = iter(rules.items())
    name, rule = next(names)
    out = F.when(rule, F.lit(name))
    for name, rule in names:
        out = out.when(rule, F.lit(name))
    return out.otherwise(F.lit(KEPT))


def _present(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct values of ``key`` with a true ``flag``."""
    return df.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))


def invoice_line_outcomes(src: ErpSource) -> DataFrame:
    """(outcome, rows, value) of the company's invoice lines.

    Lines are summed up per header outcome and item before the items are
    looked up, so a very common item is one row there.
    """
    refs = src.company("invoice_refs")
    any_null = F.coalesce(refs.agg(F.max(F.col("referenced_invoice_no").isNull())).scalar(), F.lit(False))
    referenced = _present(refs.select(F.col("referenced_invoice_no").alias("invoice_no")), "invoice_no", "__ref")
    terms = F.coalesce(F.rtrim("payment_terms") != F.lit(""), F.lit(False))
    headers = src.company("invoices").select("invoice_no", terms.alias("__terms")).join(referenced, "invoice_no", "left")
    status = _first(no_invoice=F.col("__terms").isNull(), no_payment_terms=~F.col("__terms"), returned=F.col("__ref").isNotNull() | any_null)
    lines = src.company("invoice_lines").join(headers, "invoice_no", "left").withColumn("outcome", status)
    per_item = lines.groupBy("outcome", "item_code").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("amount") + F.col("tax_amount")).alias("value")
    )
    made = _present(src.company("work_orders"), "item_code", "__made")
    dropped = (F.col("outcome") == KEPT) & F.col("__made").isNull()
    return per_item.join(made, "item_code", "left").select(F.when(dropped, "not_produced").otherwise(F.col("outcome")).alias("outcome"), "rows", "value")


def order_outcomes(src: ErpSource) -> DataFrame:
    """Each work order with ``__line``, what its quote line does to it, and ``quote_id``.

    Orders without a quote line never enter the join, where they would all
    share the null key.
    """
    segment = norm_key("segment")
    excluded = segment == F.lit(src.config.excluded_segment.upper())
    lines = src.company("quote_lines").select("quote_line_guid", "quote_id", _first(no_segment=segment.isNull(), customer_material=excluded).alias("__line"))
    orders = src.company("work_orders").select("work_order_id", "work_order_no", "quote_line_guid")
    linked = orders.where("quote_line_guid IS NOT NULL").join(lines, "quote_line_guid", "left")
    return linked.unionByName(orders.where("quote_line_guid IS NULL"), allowMissingColumns=True).withColumn("__line", F.coalesce("__line", F.lit("no_quote_line")))


def nc_outcomes(src: ErpSource) -> DataFrame:
    """(outcome, rows, value) of the company's NCs, summed up per work order before its outcome is looked up."""
    per_order = src.company("nonconformities").groupBy("work_order_id").agg(F.count(F.lit(1)).alias("rows"), F.sum(parse_cost("cost_text")).alias("value"))
    orders = order_outcomes(src).select("work_order_id", "__line")
    return per_order.join(orders, "work_order_id", "left").select(F.coalesce("__line", F.lit("no_work_order")).alias("outcome"), "rows", "value")


def work_order_outcomes(src: ErpSource) -> DataFrame:
    """(outcome, rows) of the company's work orders."""
    quoted = _present(src.company("quotes"), "quote_id", "__quoted")
    steps = src.company("process_steps").select("step_id", "work_order_id")
    booked = _present(steps.join(src.company("time_entries").select("step_id").distinct(), "step_id", "left_semi"), "work_order_id", "__booked")
    structural = ~is_production_order("work_order_no", src.config.structural_prefix)
    outcome = (
        F.when(structural, "structural").when(F.col("__line") != KEPT, F.col("__line"))
        .when(F.col("__quoted").isNull(), "no_quote").when(F.col("__booked").isNull(), "no_booking").otherwise(KEPT)
    )
    reached = order_outcomes(src).join(booked, "work_order_id", "left")
    # Only orders that got this far look for a quote; the others have none to look for.
    pending = (F.col("__line") == KEPT) & F.col("quote_id").isNotNull()
    quotes = reached.where(pending).join(quoted, "quote_id", "left").unionByName(reached.where(~pending), allowMissingColumns=True)
    return quotes.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))


def fact_source_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Rows and money of each source table by what became of them in its fact; the rows add up to the table."""
    src = ErpSource(spark, source)
    found = {"invoice_lines": invoice_line_outcomes(src), "nonconformities": nc_outcomes(src), "work_orders": work_order_outcomes(src)}
    every = spark.createDataFrame([(fact, name, 0) for fact, names in OUTCOMES.items() for name in names], "fact string, outcome string, rows bigint")
    for fact, rows in found.items():
        rows = rows.withColumn("fact", F.lit(fact))
        every = every.unionByName(rows.withColumn("value", F.col("value").cast("decimal(38,4)")) if "value" in rows.columns else rows, allowMissingColumns=True)
    return every.groupBy("fact", "outcome").agg(F.sum("rows").alias("rows"), F.sum("value").cast("decimal(38,4)").alias("value"))


# --- reference SQL (DuckDB) -------------------------------------------------
# Every rule is tested row by row with subqueries, and the kept rows are compared with the facts in the tests.

_NAMES_SQL = " UNION ALL ".join(f"SELECT '{fact}' AS fact, '{name}' AS outcome" for fact, names in OUTCOMES.items() for name in names)
_SEGMENT_SQL = "WHEN ql.segment IS NULL THEN 'no_segment' WHEN upper(rtrim(ql.segment)) = 'MATERIAL DE CLIENTE' THEN 'customer_material'"

FACT_SOURCE_RECONCILIATION_SQL = f"""WITH i AS (SELECT il.amount + il.tax_amount AS value, CASE WHEN v.invoice_no IS NULL THEN 'no_invoice'
    WHEN coalesce(rtrim(v.payment_terms), '') = '' THEN 'no_payment_terms'
    WHEN (il.invoice_no NOT IN (SELECT referenced_invoice_no FROM invoice_refs WHERE company_id = 1)) IS DISTINCT FROM true THEN 'returned'
    WHEN il.item_code NOT IN (SELECT item_code FROM work_orders WHERE company_id = 1 AND item_code IS NOT NULL) THEN 'not_produced' ELSE 'kept' END AS outcome
  FROM invoice_lines il LEFT JOIN invoices v ON v.invoice_no = il.invoice_no AND v.company_id = 1 WHERE il.company_id = 1),
n AS (SELECT {_sql_cost('nc.cost_text')} AS value, CASE WHEN w.work_order_id IS NULL THEN 'no_work_order' WHEN ql.quote_line_guid IS NULL THEN 'no_quote_line' {_SEGMENT_SQL} ELSE 'kept' END AS outcome
  FROM nonconformities nc LEFT JOIN work_orders w ON w.work_order_id = nc.work_order_id AND w.company_id = 1
  LEFT JOIN quote_lines ql ON ql.quote_line_guid = w.quote_line_guid AND ql.company_id = 1 WHERE nc.company_id = 1),
o AS (SELECT NULL AS value, CASE WHEN w.work_order_no IS NULL OR lower(substr(w.work_order_no, 1, 1)) = 'e' THEN 'structural'
    WHEN ql.quote_line_guid IS NULL THEN 'no_quote_line' {_SEGMENT_SQL}
    WHEN ql.quote_id NOT IN (SELECT quote_id FROM quotes WHERE company_id = 1) THEN 'no_quote'
    WHEN w.work_order_id NOT IN (SELECT ps.work_order_id FROM process_steps ps JOIN time_entries te ON te.step_id = ps.step_id AND te.company_id = 1
      WHERE ps.company_id = 1) THEN 'no_booking' ELSE 'kept' END AS outcome
  FROM work_orders w LEFT JOIN quote_lines ql ON ql.quote_line_guid = w.quote_line_guid AND ql.company_id = 1 WHERE w.company_id = 1),
a AS (SELECT 'invoice_lines' AS fact, outcome, value FROM i UNION ALL SELECT 'nonconformities', outcome, value FROM n
  UNION ALL SELECT 'work_orders', outcome, value FROM o)
SELECT fact, outcome, count(a.outcome) AS rows, CAST(sum(value) AS DECIMAL(38,4)) AS value
FROM ({_NAMES_SQL}) x LEFT JOIN a USING (fact, outcome) GROUP BY fact, outcome"""
