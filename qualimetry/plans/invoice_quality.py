"""Invoices seen against the non-conformities of the orders on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.operators.filters import filter_excluded_segment
from qualimetry.operators.nonconformities import derive_nc_columns
from qualimetry.plans.facts import NC_FACT_SQL
from qualimetry.sources.erp import ErpSource


def ncs_of_quote_lines(src: ErpSource) -> DataFrame:
    """The NCs of the NC fact, each once, with the quote line of their work order."""
    lines = filter_excluded_segment(src.company("quote_lines"), config=src.config).select("quote_line_guid")
    orders = src.company("work_orders").select("work_order_id", "quote_line_guid").join(lines, "quote_line_guid")
    return derive_nc_columns(src.company("nonconformities"), src.config).join(orders, "work_order_id").select(
        "quote_line_guid", "nc_id", "opened_date", "closed_date", "risk_band"
    )


def _returned(src: ErpSource) -> DataFrame:
    """Numbers of the invoices that a later note refers to."""
    return src.company("invoice_refs").where("referenced_invoice_no IS NOT NULL").select(F.col("referenced_invoice_no").alias("invoice_no")).distinct()


def invoiced_with_open_ncs(spark: SparkSession, source: str) -> DataFrame:
    """Goods invoiced while an NC on their order was still open, per NC and invoice.

    An NC is open from its opening date to the day before it was closed.
    """
    src = ErpSource(spark, source)
    value = F.sum(F.col("amount") + F.col("tax_amount")).cast("decimal(29,2)").alias("value")
    lines = src.company("invoice_lines").where("quote_line_guid IS NOT NULL").groupBy("quote_line_guid", "invoice_no").agg(value)
    sent = src.company("invoices").where("outbound AND NOT cancelled").select("invoice_no", F.to_date("issued_ts").alias("issued_date"))
    still_open = (F.col("issued_date") >= F.col("opened_date")) & (F.col("closed_date").isNull() | (F.col("issued_date") < F.col("closed_date")))
    found = lines.join(sent, "invoice_no").join(ncs_of_quote_lines(src), "quote_line_guid").where(still_open)
    return found.join(_returned(src).withColumn("__returned", F.lit(True)), "invoice_no", "left").select(
        "nc_id", "invoice_no", "issued_date", "risk_band", F.datediff("issued_date", "opened_date").alias("days_open"), "value",
        F.col("__returned").isNotNull().alias("returned"),
    )


def returned_invoice_nc_trace(spark: SparkSession, source: str) -> DataFrame:
    """Per returned invoice: the NCs of the orders on it, and whether the return led to one.

    NCs are counted per quote line and opening day before they meet the
    invoices, so a line with very many NCs stays small.
    """
    src = ErpSource(spark, source)
    returned = src.company("invoices").join(_returned(src), "invoice_no", "left_semi").select("invoice_no", F.to_date("issued_ts").alias("issued_date"))
    lines = src.company("invoice_lines").join(returned, "invoice_no", "left_semi")
    values = lines.groupBy("invoice_no").agg(F.sum(F.col("amount") + F.col("tax_amount")).cast("decimal(29,2)").alias("value"))
    made = src.company("work_orders").where("quote_line_guid IS NOT NULL").select("quote_line_guid").distinct()
    daily = ncs_of_quote_lines(src).groupBy("quote_line_guid", "opened_date").agg(F.count(F.lit(1)).alias("n"))
    traced = lines.where("quote_line_guid IS NOT NULL").select("invoice_no", "quote_line_guid").distinct().join(made, "quote_line_guid")
    after = F.col("opened_date") >= F.col("issued_date")
    ncs = traced.join(returned, "invoice_no").join(daily, "quote_line_guid", "left").groupBy("invoice_no").agg(
        F.sum("n").alias("ncs"), F.sum(F.when(after, F.col("n"))).alias("ncs_after"), F.min(F.when(after, F.col("opened_date"))).alias("first_nc_after"), F.lit(True).alias("__traced")
    )
    count = lambda c: F.coalesce(c, F.lit(0))
    outcome = F.when(F.col("__traced").isNull(), "untraceable").when(count("ncs_after") > 0, "nc_after").when(count("ncs") > 0, "other_nc").otherwise("no_nc")
    return returned.join(values, "invoice_no", "left").join(ncs, "invoice_no", "left").select(
        "invoice_no", "issued_date", "value", count("ncs").alias("ncs"), count("ncs_after").alias("ncs_after"), "first_nc_after", outcome.alias("outcome")
    )


# --- reference SQL (DuckDB) -------------------------------------------------

_NCS_SQL = f"""n AS (SELECT DISTINCT f.nc_id, f.opened_date, f.closed_date, f.risk_band, w.quote_line_guid FROM ({NC_FACT_SQL}) f
  JOIN nonconformities x ON x.nc_id = f.nc_id AND x.company_id = 1 JOIN work_orders w ON w.work_order_id = x.work_order_id AND w.company_id = 1),
refs AS (SELECT referenced_invoice_no AS no FROM invoice_refs WHERE company_id = 1 AND referenced_invoice_no IS NOT NULL),
il AS (SELECT * FROM invoice_lines WHERE company_id = 1)"""

INVOICED_WITH_OPEN_NCS_SQL = f"""WITH {_NCS_SQL}
SELECT n.nc_id, v.invoice_no, CAST(v.issued_ts AS DATE) AS issued_date, n.risk_band, CAST(CAST(v.issued_ts AS DATE) - n.opened_date AS INTEGER) AS days_open,
  CAST(sum(il.amount + il.tax_amount) AS DECIMAL(29,2)) AS value, v.invoice_no IN (SELECT no FROM refs) AS returned
FROM n JOIN il ON il.quote_line_guid = n.quote_line_guid JOIN invoices v ON v.invoice_no = il.invoice_no AND v.company_id = 1 AND v.outbound AND NOT v.cancelled
WHERE CAST(v.issued_ts AS DATE) >= n.opened_date AND (n.closed_date IS NULL OR CAST(v.issued_ts AS DATE) < n.closed_date) GROUP BY ALL"""

RETURNED_INVOICE_NC_TRACE_SQL = f"""WITH {_NCS_SQL},
r AS (SELECT invoice_no, CAST(issued_ts AS DATE) AS issued_date FROM invoices WHERE company_id = 1 AND invoice_no IN (SELECT no FROM refs)),
p AS (SELECT DISTINCT r.invoice_no, r.issued_date, n.nc_id, n.opened_date FROM r JOIN il USING (invoice_no) JOIN n ON n.quote_line_guid = il.quote_line_guid),
c AS (SELECT r.*, (SELECT CAST(sum(amount + tax_amount) AS DECIMAL(29,2)) FROM il WHERE il.invoice_no = r.invoice_no) AS value,
  (SELECT count(*) FROM p WHERE p.invoice_no = r.invoice_no) AS ncs,
  (SELECT count(*) FROM p WHERE p.invoice_no = r.invoice_no AND p.opened_date >= r.issued_date) AS ncs_after,
  (SELECT min(opened_date) FROM p WHERE p.invoice_no = r.invoice_no AND p.opened_date >= r.issued_date) AS first_nc_after FROM r)
SELECT invoice_no, issued_date, value, ncs, ncs_after, first_nc_after,
  CASE WHEN invoice_no NOT IN (SELECT il.invoice_no FROM il JOIN work_orders w ON w.quote_line_guid = il.quote_line_guid AND w.company_id = 1) THEN 'untraceable'
    WHEN ncs_after > 0 THEN 'nc_after' WHEN ncs > 0 THEN 'other_nc' ELSE 'no_nc' END AS outcome
FROM c"""
