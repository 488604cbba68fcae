"""Where the cost of non-conformities arises and which orders it hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualimetry.functions.text import parse_cost
from qualimetry.operators.filters import filter_excluded_segment, filter_payment_terms
from qualimetry.operators.lookups import null_aware_not_in
from qualimetry.plans.facts import NC_FACT_SQL
from qualimetry.plans.model import model_for
from qualimetry.sources.erp import ErpSource


def billed_lines(src: ErpSource) -> DataFrame:
    """The invoice lines that the invoice fact keeps, as they stand in the source.

    The fact repeats a line for each work order and quote version it is linked
    to; here the same rules are membership tests, so a line stays one row.
    """
    made = src.company("work_orders").select("item_code")
    headers = null_aware_not_in(filter_payment_terms(src.company("invoices")), "invoice_no", src.company("invoice_refs"), "referenced_invoice_no")
    lines = src.company("invoice_lines")
    return lines.join(made.distinct(), "item_code", "left_semi").join(headers.select("invoice_no"), "invoice_no", "left_semi")


def order_line_cost_of_quality(spark: SparkSession, source: str) -> DataFrame:
    """Per sold quote line with NCs: their number and cost against the revenue invoiced for the line.

    NCs and invoice lines are summed up per quote line before they meet, so
    neither multiplies the other.
    """
    src = ErpSource(spark, source)
    cost = parse_cost("cost_text")
    per_order = src.company("nonconformities").where("work_order_id IS NOT NULL").groupBy("work_order_id").agg(
        F.count(F.lit(1)).alias("ncs"), F.sum(cost).alias("cost")
    )
    orders = src.company("work_orders").where("quote_line_guid IS NOT NULL").select("work_order_id", "quote_line_guid")
    sold = filter_excluded_segment(src.company("quote_lines"), config=src.config).select("quote_line_guid", "segment")
    losses = per_order.join(orders, "work_order_id").groupBy("quote_line_guid").agg(F.sum("ncs").alias("ncs"), F.sum("cost").cast("decimal(28,4)").alias("cost"))
    billed = billed_lines(src).where("quote_line_guid IS NOT NULL").groupBy("quote_line_guid").agg(
        F.count_distinct("invoice_no").alias("invoices"), F.sum(F.col("amount") + F.col("tax_amount")).cast("decimal(29,2)").alias("revenue")
    )
    return sold.join(losses, "quote_line_guid").join(billed, "quote_line_guid", "left").select(
        "quote_line_guid", "segment", "ncs", "cost", F.coalesce("invoices", F.lit(0)).alias("invoices"), "revenue",
        F.try_divide(F.col("cost").cast("double"), F.col("revenue").cast("double")).alias("cost_share"),
    )


def phase_cost_of_quality(spark: SparkSession, source: str) -> DataFrame:
    """NCs and their cost per production phase and opening quarter, with the phase's share of the quarter's cost."""
    nc = model_for(spark, source).nc.where("opened_date IS NOT NULL")
    phases = nc.groupBy("phase", F.trunc("opened_date", "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("ncs"), F.sum("cost").cast("decimal(28,4)").alias("cost")
    )
    whole = F.sum("cost").over(Window.partitionBy("quarter_start"))  # one row per phase
    return phases.withColumn("share", F.try_divide(F.col("cost").cast("double"), whole.cast("double")))


# --- reference SQL (DuckDB) -------------------------------------------------

ORDER_LINE_COST_OF_QUALITY_SQL = f"""WITH fact AS ({NC_FACT_SQL}),
n AS (SELECT w.quote_line_guid, count(*) AS ncs, CAST(sum(f.cost) AS DECIMAL(28,4)) AS cost
      FROM (SELECT DISTINCT nc_id, cost FROM fact) f JOIN nonconformities nc ON nc.nc_id = f.nc_id AND nc.company_id = 1
      JOIN work_orders w ON w.work_order_id = nc.work_order_id AND w.company_id = 1 GROUP BY ALL),
i AS (SELECT quote_line_guid, count(DISTINCT invoice_no) AS invoices, CAST(sum(amount + tax_amount) AS DECIMAL(29,2)) AS revenue
      FROM invoice_lines WHERE company_id = 1 AND item_code IN (SELECT item_code FROM work_orders WHERE company_id = 1)
        AND invoice_no IN (SELECT invoice_no FROM invoices WHERE company_id = 1 AND rtrim(payment_terms) <> '')
        AND invoice_no NOT IN (SELECT referenced_invoice_no FROM invoice_refs WHERE company_id = 1)
      GROUP BY ALL)
SELECT n.quote_line_guid, ql.segment, n.ncs, n.cost, coalesce(i.invoices, 0) AS invoices, i.revenue,
  CASE WHEN i.revenue <> 0 THEN CAST(n.cost AS DOUBLE) / CAST(i.revenue AS DOUBLE) END AS cost_share
FROM n JOIN quote_lines ql ON ql.quote_line_guid = n.quote_line_guid LEFT JOIN i ON i.quote_line_guid = n.quote_line_guid"""

PHASE_COST_OF_QUALITY_SQL = f"""WITH p AS (SELECT phase, CAST(date_trunc('quarter', opened_date) AS DATE) AS quarter_start, count(*) AS ncs,
  CAST(sum(cost) AS DECIMAL(28,4)) AS cost FROM ({NC_FACT_SQL}) WHERE opened_date IS NOT NULL GROUP BY ALL),
q AS (SELECT quarter_start, sum(cost) AS whole FROM p GROUP BY ALL)
SELECT p.*, CASE WHEN q.whole <> 0 THEN CAST(p.cost AS DOUBLE) / CAST(q.whole AS DOUBLE) END AS share FROM p JOIN q USING (quarter_start)"""
