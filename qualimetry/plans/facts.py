"""The three fact tables of the quality model.

Each builder takes an :class:`ErpSource` and returns a lazy DataFrame; joins
and aggregates are left to Catalyst and AQE (broadcast when a side's measured
size allows it, otherwise a shuffle join). Hand-made choices are noted where
they change the plan: pre-aggregation before a skewed join, lookups reduced to
one row per key, join order that lets two joins share one partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualimetry.functions.text import is_production_order, parse_int_text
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
from qualimetry.operators.nonconformities import derive_nc_columns
from qualimetry.sources.erp import ErpSource

NC_FACT_COLUMNS = (
    "nc_id", "segment", "customer_id", "customer_name", "family", "work_order_label", "phase",
    "opened_date", "concluded", "closed_date", "resolution_days", "methodology",
    "score1", "score2", "score3", "risk_score", "risk_band", "cost",
)

WORK_ORDER_FACT_COLUMNS = (
    "work_order_num", "title", "segment", "customer_id", "customer_name", "first_entry_date",
)

INVOICE_FACT_COLUMNS = (
    "invoice_no", "issued_date", "cancelled", "status_text", "cfop", "inbound", "outbound",
    "item_code", "work_order_no", "product", "qty", "unit", "line_value", "billing_order_id",
    "quote_qty_billed", "quote_qty", "quote_qty_unbilled",
)


def nc_commercial_context(src: ErpSource) -> DataFrame:
    """Per company work order: its quote line's segment and quote id.

    Work orders without a quote line, or whose line carries no segment or the
    customer-material one, have no row, which drops their NCs from the fact.
    """
    wo = src.company("work_orders").select("work_order_id", "quote_line_guid")
    ql = filter_excluded_segment(src.company("quote_lines"), config=src.config).select(
        "quote_line_guid", "quote_id", "segment"
    )
    return wo.join(ql, "quote_line_guid", "inner").select("work_order_id", "quote_id", "segment")


def fact_nonconformities_df(src: ErpSource, ncs: DataFrame | None = None) -> DataFrame:
    """NC fact: NCs with segment, customer, lifecycle, risk and cost.

    ``ncs`` replaces the company's nonconformities table (same columns), so a
    stored fact can be rebuilt for a subset of NCs. An NC is repeated once per
    version of its quote (quote ids are not unique), and kept once with a NULL
    customer when the quote header is missing.
    """
    base = src.company("nonconformities") if ncs is None else ncs
    nc = derive_nc_columns(
        base.select(
            "nc_id", "work_order_id", "work_order_label", "family", "phase", "opened_ts",
            "concluded_ts", "verified_ts", "score1_text", "score2_text", "score3_text", "cost_text",
        ),
        src.config,
    )
    quotes = src.company("quotes").select("quote_id", "customer_id", "customer_name")
    return (
        nc.join(nc_commercial_context(src), "work_order_id", "inner")
        .join(quotes, "quote_id", "left")
        .select(*NC_FACT_COLUMNS)
    )


def production_chain_first_entry(src: ErpSource, entries: DataFrame | None = None) -> DataFrame:
    """Earliest booking per production work order, with its commercial context.

    Time entries are reduced to one row per step (earliest entry time) before
    any join. A catch-all step may hold a large share of all bookings; the
    partial aggregate collapses it inside each map task, so no join or
    shuffle partition ever sees the hot key's rows.
    """
    bookings = src.company("time_entries") if entries is None else entries
    first_per_step = bookings.groupBy("step_id").agg(F.min("entry_ts").alias("first_entry_ts"))
    steps = src.company("process_steps").select("step_id", "work_order_id")
    wo = filter_non_structural(src.company("work_orders"), src.config).select(
        "work_order_id", "work_order_no", "title", "quote_line_guid"
    )
    ql = filter_excluded_segment(src.company("quote_lines"), config=src.config).select(
        "quote_line_guid", "quote_id", "segment"
    )
    quotes = src.company("quotes").select("quote_id", "customer_id", "customer_name")
    return (
        first_per_step.join(steps, "step_id", "inner")
        .join(wo, "work_order_id", "inner")
        .join(ql, "quote_line_guid", "inner")
        .join(quotes, "quote_id", "inner")
    )


def fact_work_orders_df(src: ErpSource, sort: bool = True, entries: DataFrame | None = None) -> DataFrame:
    """Work-order fact: one row per (number, title, segment, customer) with the first entry date.

    The number is read as an integer, so ``007`` and ``7`` merge; a number
    that is not an integer becomes NULL and forms its own group. Sorted by
    number descending, NULLs last, unless ``sort`` is false (for consumers that
    aggregate or store it, where the range shuffle would be wasted).
    ``entries`` replaces the company's time entries (a batch of them).
    """
    fact = (
        production_chain_first_entry(src, entries)
        .groupBy(
            parse_int_text("work_order_no").alias("work_order_num"),
            "title",
            "segment",
            "customer_id",
            "customer_name",
        )
        .agg(F.to_date(F.min("first_entry_ts")).alias("first_entry_date"))
        .select(*WORK_ORDER_FACT_COLUMNS)
    )
    return fact.orderBy(F.col("work_order_num").desc_nulls_last()) if sort else fact


def _line_key(guid: str) -> F.Column:
    """Join key for quote-line links that spreads unlinked lines.

    Unlinked invoice lines (NULL GUID) are a large share of all lines. As a
    join key NULL would hash them all into one shuffle partition; a per-row
    key that can match no GUID spreads them evenly and changes no result.
    """
    spread = F.concat(
        F.lit("\u0000"),
        F.xxhash64("invoice_no", "item_code", "product", "qty", "amount").cast("string"),
    )
    return F.coalesce(F.col(guid), spread)


def eligible_invoice_lines(src: ErpSource) -> DataFrame:
    """Invoice lines before the multiplying joins, each source row once.

    Lines are kept when their item has a work order and their invoice has
    payment terms and is not referenced as returned; they carry the header
    fields, the billing order and the per-item fallbacks.
    """
    cfg = src.config
    is_prod = is_production_order("work_order_no", cfg.structural_prefix)
    # One row per item with a work order: membership plus both fallbacks.
    items = item_work_order_lookup(src.company("work_orders"), is_prod).join(
        item_quote_line_lookup(src.company("quote_lines")), "item_code", "left"
    )
    headers = null_aware_not_in(
        filter_payment_terms(src.company("invoices")),
        "invoice_no",
        src.company("invoice_refs"),
        "referenced_invoice_no",
    ).join(first_billing_order(src.company("billing_orders"), cfg.active_billing), "invoice_no", "left")
    return (
        src.company("invoice_lines")
        .select("invoice_no", "item_code", "product", "qty", "unit", "amount", "tax_amount", "quote_line_guid")
        .join(items, "item_code", "inner")
        .join(headers, "invoice_no", "inner")
    )


def fact_invoice_lines_df(src: ErpSource) -> DataFrame:
    """Invoice-line fact: billed lines of items made in-house, with value and billing progress.

    Each eligible line is multiplied by its quote line, its won current quote
    versions and the production work orders of the same quote line, as the
    left joins of the extraction do; lookups by item fill what the links
    leave empty.
    """
    cfg = src.config
    work_orders = src.company("work_orders")
    quote_lines = src.company("quote_lines")
    lines = eligible_invoice_lines(src).withColumn("__line_key", _line_key("quote_line_guid"))
    # Quote versions multiply quote lines here, so invoice lines never meet the quote id, which many of them lack.
    won = filter_won_quotes(src.company("quotes"), cfg).select("quote_id")
    linked_ql = quote_lines.join(won, "quote_id", "left").select(
        F.col("quote_line_guid").alias("__line_key"),
        F.col("qty").alias("__ql_qty"),
        F.col("qty_billed").alias("__ql_qty_billed"),
    )
    linked_wo = filter_non_structural(work_orders, cfg).select(
        F.col("quote_line_guid").alias("__line_key"), F.col("work_order_no").alias("__wo_no")
    )

    # Both GUID joins use the same key, so they share one partitioning of the lines.
    joined = lines.join(linked_ql, "__line_key", "left").join(linked_wo, "__line_key", "left")
    quote_qty = F.coalesce("__ql_qty", "fallback_qty")
    quote_qty_billed = F.coalesce("__ql_qty_billed", "fallback_qty_billed")
    unbilled = quote_qty - quote_qty_billed
    return joined.select(
        "invoice_no",
        F.to_date("issued_ts").alias("issued_date"),
        "cancelled",
        "status_text",
        "cfop",
        "inbound",
        "outbound",
        "item_code",
        F.coalesce("__wo_no", "fallback_work_order_no").alias("work_order_no"),
        "product",
        "qty",
        "unit",
        (F.col("amount") + F.col("tax_amount")).alias("line_value"),
        "billing_order_id",
        quote_qty_billed.alias("quote_qty_billed"),
        quote_qty.alias("quote_qty"),
        F.when(unbilled < 0, F.lit(0)).otherwise(unbilled).cast("decimal(19,2)").alias("quote_qty_unbilled"),
    )


def fact_nonconformities(spark, source: str) -> DataFrame:
    """NC fact of the quality model, read from the extract at ``source``."""
    return fact_nonconformities_df(ErpSource(spark, source))


def fact_work_orders(spark, source: str) -> DataFrame:
    """Work-order fact, newest number first."""
    return fact_work_orders_df(ErpSource(spark, source), sort=True)


def fact_invoice_lines(spark, source: str) -> DataFrame:
    """Invoice-line fact of the quality model."""
    return fact_invoice_lines_df(ErpSource(spark, source))


# --- reference SQL (DuckDB) -------------------------------------------------
# The same facts written as plain SQL over the raw tables, for testing the
# DataFrame plans against an independent engine.


def _sql_int(x: str, empty: str) -> str:
    t = f"trim({x})"
    return (
        f"(CASE WHEN {t} = '' THEN {empty} "
        f"WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"
    )


def _sql_cost(x: str) -> str:
    t = f"trim(translate({x}, ',.', '.'))"
    return (
        f"(CASE WHEN {t} = '' THEN CAST(0 AS DECIMAL(18,4)) "
        f"WHEN regexp_full_match({t}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(18,4)) END)"
    )


_SQL_PRODUCTION_ORDER = "work_order_no IS NOT NULL AND lower(substr(work_order_no, 1, 1)) <> 'e'"
_SQL_SEGMENT_OK = "upper(rtrim(segment)) <> 'MATERIAL DE CLIENTE'"

NC_FACT_SQL = f"""
WITH nc AS (SELECT * FROM nonconformities WHERE company_id = 1),
wo AS (SELECT work_order_id, quote_line_guid FROM work_orders WHERE company_id = 1),
ql AS (SELECT quote_line_guid, quote_id, segment FROM quote_lines WHERE company_id = 1 AND {_SQL_SEGMENT_OK}),
q AS (SELECT quote_id, customer_id, customer_name FROM quotes WHERE company_id = 1),
base AS (
  SELECT nc.*, ql.segment, q.customer_id, q.customer_name,
    CASE WHEN nc.verified_ts >= nc.concluded_ts THEN nc.verified_ts ELSE nc.concluded_ts END AS closing_ts,
    CASE WHEN nc.opened_ts < TIMESTAMP '2023-06-01' THEN 'PFMEA' ELSE 'GUT' END AS methodology,
    CAST({_sql_int('score1_text', '0')} AS BIGINT) * CAST({_sql_int('score2_text', '0')} AS BIGINT)
      * CAST({_sql_int('score3_text', '0')} AS BIGINT) AS risk_score
  FROM nc JOIN wo ON nc.work_order_id = wo.work_order_id
  JOIN ql ON wo.quote_line_guid = ql.quote_line_guid
  LEFT JOIN q ON ql.quote_id = q.quote_id
)
SELECT nc_id, segment, customer_id, customer_name, family, work_order_label, phase,
  CAST(opened_ts AS DATE) AS opened_date,
  CAST(CASE WHEN concluded_ts IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS concluded,
  CAST(closing_ts AS DATE) AS closed_date,
  CAST(CAST(closing_ts + INTERVAL 12 HOUR AS DATE) - CAST(opened_ts + INTERVAL 12 HOUR AS DATE) AS INTEGER)
    AS resolution_days,
  methodology,
  {_sql_int('score1_text', 'NULL')} AS score1,
  {_sql_int('score2_text', 'NULL')} AS score2,
  {_sql_int('score3_text', 'NULL')} AS score3,
  risk_score,
  CASE WHEN methodology = 'PFMEA' THEN
    CASE WHEN risk_score <= 100 THEN 'Baixo' WHEN risk_score <= 500 THEN 'Moderado'
         WHEN risk_score <= 1000 THEN 'Alto' END
  ELSE
    CASE WHEN risk_score <= 50 THEN 'Baixo' WHEN risk_score <= 100 THEN 'Moderado'
         WHEN risk_score <= 125 THEN 'Alto' END
  END AS risk_band,
  {_sql_cost('cost_text')} AS cost
FROM base
"""

WORK_ORDER_FACT_SQL = f"""
WITH te AS (SELECT step_id, entry_ts FROM time_entries WHERE company_id = 1),
ps AS (SELECT step_id, work_order_id FROM process_steps WHERE company_id = 1),
wo AS (SELECT work_order_id, work_order_no, title, quote_line_guid FROM work_orders
       WHERE company_id = 1 AND {_SQL_PRODUCTION_ORDER}),
ql AS (SELECT quote_line_guid, quote_id, segment FROM quote_lines WHERE company_id = 1 AND {_SQL_SEGMENT_OK}),
q AS (SELECT quote_id, customer_id, customer_name FROM quotes WHERE company_id = 1)
SELECT {_sql_int('wo.work_order_no', '0')} AS work_order_num, wo.title, ql.segment, q.customer_id,
  q.customer_name, min(CAST(te.entry_ts AS DATE)) AS first_entry_date
FROM te JOIN ps ON te.step_id = ps.step_id
JOIN wo ON ps.work_order_id = wo.work_order_id
JOIN ql ON wo.quote_line_guid = ql.quote_line_guid
JOIN q ON ql.quote_id = q.quote_id
GROUP BY ALL
ORDER BY work_order_num DESC NULLS LAST
"""

INVOICE_FACT_SQL = f"""
WITH il AS (SELECT * FROM invoice_lines WHERE company_id = 1),
inv AS (SELECT * FROM invoices WHERE company_id = 1 AND rtrim(payment_terms) <> ''
        AND invoice_no NOT IN (SELECT referenced_invoice_no FROM invoice_refs WHERE company_id = 1)),
ql AS (SELECT * FROM quote_lines WHERE company_id = 1),
wq AS (SELECT quote_id FROM quotes WHERE company_id = 1 AND upper(rtrim(stage)) = 'GANHOU' AND status = 1),
wo AS (SELECT * FROM work_orders WHERE company_id = 1),
pwo AS (SELECT * FROM wo WHERE {_SQL_PRODUCTION_ORDER}),
bo AS (SELECT invoice_no, min(billing_order_id) AS billing_order_id FROM billing_orders
       WHERE company_id = 1 AND status = 1 GROUP BY invoice_no),
wo_fb AS (SELECT item_code, arg_min(work_order_no, work_order_id) AS fb_no FROM pwo GROUP BY item_code),
ql_fb AS (SELECT item_code, arg_min_null(qty, quote_line_guid) AS fb_qty,
          arg_min_null(qty_billed, quote_line_guid) AS fb_billed FROM ql GROUP BY item_code),
j AS (
  SELECT il.*, inv.issued_ts, inv.cancelled, inv.status_text, inv.cfop, inv.inbound, inv.outbound,
    coalesce(pwo.work_order_no, wo_fb.fb_no) AS wo_no,
    coalesce(ql.qty, ql_fb.fb_qty) AS q_qty, coalesce(ql.qty_billed, ql_fb.fb_billed) AS q_billed,
    bo.billing_order_id
  FROM il JOIN inv ON il.invoice_no = inv.invoice_no
  LEFT JOIN ql ON il.quote_line_guid = ql.quote_line_guid
  LEFT JOIN wq ON ql.quote_id = wq.quote_id
  LEFT JOIN pwo ON il.quote_line_guid = pwo.quote_line_guid
  LEFT JOIN bo ON il.invoice_no = bo.invoice_no
  LEFT JOIN wo_fb ON il.item_code = wo_fb.item_code
  LEFT JOIN ql_fb ON il.item_code = ql_fb.item_code
  WHERE il.item_code IN (SELECT item_code FROM wo)
)
SELECT invoice_no, CAST(issued_ts AS DATE) AS issued_date, cancelled, status_text, cfop, inbound, outbound,
  item_code, wo_no AS work_order_no, product, qty, unit,
  CAST(amount + tax_amount AS DECIMAL(19,2)) AS line_value, billing_order_id,
  q_billed AS quote_qty_billed, q_qty AS quote_qty,
  CAST(CASE WHEN q_qty - q_billed < 0 THEN 0 ELSE q_qty - q_billed END AS DECIMAL(19,2)) AS quote_qty_unbilled
FROM j
"""
