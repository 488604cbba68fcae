"""Intermediate steps of the fact builders, runnable on their own over the whole extract.

Each returns the table one step of a fact produces, so a step can be
inspected, tested or reused without building the whole fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.functions.text import is_production_order
from qualimetry.operators.filters import (
    filter_excluded_segment,
    filter_non_structural,
    filter_payment_terms,
    filter_won_quotes,
)
from qualimetry.operators.lookups import (
    first_billing_order,
    item_quote_line_lookup,
    item_work_order_lookup,
    null_aware_not_in,
)
from qualimetry.plans.facts import (
    WORK_ORDER_FACT_SQL,
    eligible_invoice_lines,
    fact_work_orders_df,
    nc_commercial_context,
)
from qualimetry.sources.erp import ErpSource


def invoices_with_payment_terms(spark: SparkSession, source: str) -> DataFrame:
    """Company invoices whose payment terms are set and not blank."""
    return filter_payment_terms(ErpSource(spark, source).company("invoices"))


def production_work_orders(spark: SparkSession, source: str) -> DataFrame:
    """Company work orders that are not structural (number set, no structural prefix)."""
    src = ErpSource(spark, source)
    return filter_non_structural(src.company("work_orders"), src.config)


def quote_lines_without_customer_material(spark: SparkSession, source: str) -> DataFrame:
    """Company quote lines with a segment other than customer-supplied material."""
    src = ErpSource(spark, source)
    return filter_excluded_segment(src.company("quote_lines"), config=src.config)


def won_current_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Current versions of the company's won quotes."""
    src = ErpSource(spark, source)
    return filter_won_quotes(src.company("quotes"), src.config)


def unreturned_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Company invoices not referenced as returned (SQL NOT IN rules)."""
    src = ErpSource(spark, source)
    return null_aware_not_in(src.company("invoices"), "invoice_no", src.company("invoice_refs"), "referenced_invoice_no")


def produced_item_invoice_lines(spark: SparkSession, source: str) -> DataFrame:
    """Company invoice lines whose item has a company work order (structural ones count)."""
    src = ErpSource(spark, source)
    items = src.company("work_orders").select(F.col("item_code").alias("__item")).distinct()
    lines = src.company("invoice_lines")
    return lines.join(items, lines["item_code"] == items["__item"], "left_semi")


def invoice_billing_orders(spark: SparkSession, source: str) -> DataFrame:
    """Per invoice number, its lowest active billing order."""
    src = ErpSource(spark, source)
    return first_billing_order(src.company("billing_orders"), src.config.active_billing)


def item_fallbacks(spark: SparkSession, source: str) -> DataFrame:
    """Per item with a work order: fallback work-order number and quote quantities."""
    src = ErpSource(spark, source)
    is_prod = is_production_order("work_order_no", src.config.structural_prefix)
    return item_work_order_lookup(src.company("work_orders"), is_prod).join(
        item_quote_line_lookup(src.company("quote_lines")), "item_code", "left"
    )


def eligible_invoice_lines_job(spark: SparkSession, source: str) -> DataFrame:
    """Invoice lines kept by the invoice fact, before its multiplying joins."""
    return eligible_invoice_lines(ErpSource(spark, source)).select(
        "invoice_no", "item_code", "product", "qty", "amount", "tax_amount", "quote_line_guid", "billing_order_id"
    )


def work_order_commercial_context(spark: SparkSession, source: str) -> DataFrame:
    """Per company work order with a quoted segment: its quote id and segment."""
    return nc_commercial_context(ErpSource(spark, source))


def first_time_entry(spark: SparkSession, source: str) -> DataFrame:
    """Earliest booking date per work-order group, unsorted (the work-order fact before its sort)."""
    return fact_work_orders_df(ErpSource(spark, source), sort=False)


# --- reference SQL (DuckDB) -------------------------------------------------

INVOICES_WITH_PAYMENT_TERMS_SQL = "SELECT * FROM invoices WHERE company_id = 1 AND rtrim(payment_terms) <> ''"

PRODUCTION_WORK_ORDERS_SQL = """SELECT * FROM work_orders WHERE company_id = 1 AND work_order_no IS NOT NULL
  AND lower(substr(work_order_no, 1, 1)) <> 'e'"""

QUOTE_LINES_WITHOUT_CUSTOMER_MATERIAL_SQL = """SELECT * FROM quote_lines WHERE company_id = 1
  AND upper(rtrim(segment)) <> 'MATERIAL DE CLIENTE'"""

WON_CURRENT_QUOTES_SQL = "SELECT * FROM quotes WHERE company_id = 1 AND upper(rtrim(stage)) = 'GANHOU' AND status = 1"

UNRETURNED_INVOICES_SQL = """SELECT * FROM invoices WHERE company_id = 1
  AND invoice_no NOT IN (SELECT referenced_invoice_no FROM invoice_refs WHERE company_id = 1)"""

PRODUCED_ITEM_INVOICE_LINES_SQL = """SELECT * FROM invoice_lines WHERE company_id = 1
  AND item_code IN (SELECT item_code FROM work_orders WHERE company_id = 1)"""

INVOICE_BILLING_ORDERS_SQL = """SELECT invoice_no, min(billing_order_id) AS billing_order_id FROM billing_orders
WHERE company_id = 1 AND status = 1 AND invoice_no IS NOT NULL GROUP BY invoice_no"""

ITEM_FALLBACKS_SQL = """WITH w AS (SELECT item_code,
    arg_min(work_order_no, work_order_id) FILTER (WHERE work_order_no IS NOT NULL
      AND lower(substr(work_order_no, 1, 1)) <> 'e') AS fallback_work_order_no
  FROM work_orders WHERE company_id = 1 GROUP BY item_code),
q AS (SELECT item_code, arg_min_null(qty, quote_line_guid) AS fallback_qty,
    arg_min_null(qty_billed, quote_line_guid) AS fallback_qty_billed
  FROM quote_lines WHERE company_id = 1 AND item_code IS NOT NULL GROUP BY item_code)
SELECT w.item_code, w.fallback_work_order_no, q.fallback_qty, q.fallback_qty_billed
FROM w LEFT JOIN q ON w.item_code = q.item_code"""

ELIGIBLE_INVOICE_LINES_JOB_SQL = f"""SELECT il.invoice_no, il.item_code, il.product, il.qty, il.amount, il.tax_amount,
  il.quote_line_guid, b.billing_order_id
FROM ({PRODUCED_ITEM_INVOICE_LINES_SQL}) il
JOIN (SELECT * FROM invoices WHERE company_id = 1 AND rtrim(payment_terms) <> ''
      AND invoice_no NOT IN (SELECT referenced_invoice_no FROM invoice_refs WHERE company_id = 1)) h
  ON il.invoice_no = h.invoice_no
LEFT JOIN ({INVOICE_BILLING_ORDERS_SQL}) b ON il.invoice_no = b.invoice_no"""

WORK_ORDER_COMMERCIAL_CONTEXT_SQL = f"""SELECT w.work_order_id, ql.quote_id, ql.segment FROM work_orders w
JOIN ({QUOTE_LINES_WITHOUT_CUSTOMER_MATERIAL_SQL}) ql ON w.quote_line_guid = ql.quote_line_guid
WHERE w.company_id = 1"""

FIRST_TIME_ENTRY_SQL = WORK_ORDER_FACT_SQL.replace("ORDER BY work_order_num DESC NULLS LAST", "")
