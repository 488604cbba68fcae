"""Reports over quotes, quote lines, customers and work-order numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.functions.text import folded_name, is_production_order, norm_key, parse_int_text
from qualimetry.operators.filters import filter_excluded_segment
from qualimetry.sources.erp import ErpSource


def quote_line_billing_progress(spark: SparkSession, source: str) -> DataFrame:
    """Per quote line: quoted, billed and invoiced quantities and what remains unbilled.

    Invoice quantities are summed per GUID before the join, one row per line.
    """
    src = ErpSource(spark, source)
    invoiced = (
        src.company("invoice_lines").where(F.col("quote_line_guid").isNotNull())
        .groupBy("quote_line_guid").agg(F.sum("qty").alias("invoiced_qty"))
    )
    diff = F.col("qty") - F.col("qty_billed")
    return src.company("quote_lines").join(invoiced, "quote_line_guid", "left").select(
        "quote_line_guid", "quote_id", "item_code", "qty", "qty_billed",
        F.col("invoiced_qty").cast("decimal(28,2)").alias("invoiced_qty"),
        F.when(diff < 0, F.lit(0)).otherwise(diff).cast("decimal(19,2)").alias("unbilled"),
        (F.col("qty_billed") > F.col("qty")).alias("over_billed"),
    )


def overbilled_quote_lines_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Per segment, quote lines billed beyond their quoted quantity and the excess."""
    ql = ErpSource(spark, source).company("quote_lines").where(F.col("qty").isNotNull() & F.col("qty_billed").isNotNull())
    over = F.col("qty_billed") > F.col("qty")
    return ql.groupBy(norm_key("segment").alias("segment")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(over).alias("over_billed"),
        F.sum(F.when(over, F.col("qty_billed") - F.col("qty"))).cast("decimal(29,2)").alias("excess"),
        (F.count_if(over) / F.count(F.lit(1))).alias("over_share"),
    )


def quote_win_rate_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Share of current quotes won, per segment of their lines."""
    src = ErpSource(spark, source)
    cfg = src.config
    current = (
        src.company("quotes").where(F.col("status") == cfg.current_status)
        .groupBy("quote_id").agg(F.max((norm_key("stage") == F.lit(cfg.won_stage)).cast("int")).alias("__won"))
    )
    lines = src.company("quote_lines").select("quote_id", "quote_line_guid", norm_key("segment").alias("segment"), "qty")
    joined = lines.join(current, "quote_id")
    return joined.groupBy("segment").agg(
        F.count_distinct("quote_id").alias("quotes"),
        F.count_distinct(F.when(F.col("__won") == 1, F.col("quote_id"))).alias("won"),
        (F.count_distinct(F.when(F.col("__won") == 1, F.col("quote_id"))) / F.count_distinct("quote_id")).alias("win_rate"),
        F.sum("qty").cast("decimal(28,2)").alias("quoted_qty"),
    )


def quote_version_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Quotes whose version history has no single current version."""
    cfg = ErpSource(spark, source).config
    quotes = ErpSource(spark, source).company("quotes")
    current = F.col("status") == cfg.current_status
    stage = F.upper(F.trim("stage"))
    return (
        quotes.groupBy("quote_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(current).alias("current_rows"),
            F.array_sort(F.collect_set(F.when(current, stage))).alias("stages"),
        )
        .where(F.col("current_rows") != 1)
    )


def quote_customer_name_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Current quotes by how their customer-name copy compares with the register.

    The kind depends only on (customer id, name copy), so quotes are counted
    per such pair first and only the pairs meet the register.
    """
    src = ErpSource(spark, source)
    pairs = (
        src.company("quotes").where(F.col("status") == src.config.current_status)
        .groupBy("customer_id", "customer_name").agg(F.count(F.lit(1)).alias("__quotes"))
    )
    register = src.company("customers").select(
        "customer_id", F.col("customer_name").alias("__reg"), folded_name("customer_name").alias("__reg_folded"), F.lit(1).alias("__row")
    ).distinct()
    matched = pairs.join(register, "customer_id", "left").groupBy("customer_id", "customer_name", "__quotes").agg(
        F.count("__row").alias("__names"),
        F.max((F.col("__reg") == F.col("customer_name")).cast("int")).alias("__exact"),
        F.max((F.col("__reg_folded") == folded_name("customer_name")).cast("int")).alias("__folded"),
    )
    kind = (
        F.when(F.col("__names") == 0, F.lit("no_customer"))
        .when(F.col("__exact") == 1, F.lit("exact"))
        .when(F.col("__folded") == 1, F.lit("case_or_space"))
        .otherwise(F.lit("different"))
    )
    return matched.groupBy(kind.alias("kind")).agg(
        F.sum("__quotes").alias("quotes"), F.count_distinct("customer_id").alias("customers")
    )


def customer_name_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Customer ids registered under more than one name, and whether only case and spacing differ.

    Names are first made distinct per id, so the collected list holds one
    entry per distinct spelling of one id.
    """
    names = ErpSource(spark, source).company("customers").where(F.col("customer_name").isNotNull()).select(
        "customer_id", "customer_name"
    ).distinct()
    return (
        names.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("names"),
            F.array_sort(F.collect_list("customer_name")).alias("name_list"),
            (F.count_distinct(folded_name("customer_name")) == 1).alias("case_space_only"),
        )
        .where(F.col("names") >= 2)
    )


def work_order_number_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Integer work-order numbers shared by two or more production work orders."""
    src = ErpSource(spark, source)
    wo = src.company("work_orders").where(is_production_order("work_order_no", src.config.structural_prefix))
    numbered = wo.select("work_order_id", "work_order_no", parse_int_text("work_order_no").alias("work_order_num")).where(
        F.col("work_order_num").isNotNull()
    )
    return (
        numbered.groupBy("work_order_num")
        .agg(
            F.count_distinct("work_order_id").alias("work_orders"),
            F.array_sort(F.collect_set("work_order_no")).alias("raw_numbers"),
        )
        .where(F.col("work_orders") >= 2)
    )


def work_order_nc_rate_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Per segment, the share of work orders that received at least one NC."""
    src = ErpSource(spark, source)
    ql = filter_excluded_segment(src.company("quote_lines"), config=src.config).select(
        "quote_line_guid", norm_key("segment").alias("segment")
    )
    wo = src.company("work_orders").select("work_order_id", "quote_line_guid").join(ql, "quote_line_guid")
    with_nc = src.company("nonconformities").where(F.col("work_order_id").isNotNull()).select("work_order_id").distinct()
    flagged = wo.join(with_nc.withColumn("__nc", F.lit(1)), "work_order_id", "left")
    return flagged.groupBy("segment").agg(
        F.count_distinct("work_order_id").alias("work_orders"),
        F.count_distinct(F.when(F.col("__nc") == 1, F.col("work_order_id"))).alias("with_nc"),
    ).withColumn("rate", F.col("with_nc") / F.col("work_orders"))


# --- reference SQL (DuckDB) -------------------------------------------------

_FOLD = "lower(trim(regexp_replace({x}, '\\s+', ' ', 'g')))"

QUOTE_LINE_BILLING_PROGRESS_SQL = """SELECT ql.quote_line_guid, ql.quote_id, ql.item_code, ql.qty, ql.qty_billed,
  CAST((SELECT sum(il.qty) FROM invoice_lines il WHERE il.company_id = 1
        AND il.quote_line_guid = ql.quote_line_guid) AS DECIMAL(28,2)) AS invoiced_qty,
  CAST(CASE WHEN ql.qty - ql.qty_billed < 0 THEN 0 ELSE ql.qty - ql.qty_billed END AS DECIMAL(19,2)) AS unbilled,
  ql.qty_billed > ql.qty AS over_billed
FROM quote_lines ql WHERE ql.company_id = 1"""

OVERBILLED_QUOTE_LINES_BY_SEGMENT_SQL = """SELECT upper(rtrim(segment)) AS segment, count(*) AS lines,
  count(*) FILTER (WHERE qty_billed > qty) AS over_billed,
  CAST(sum(qty_billed - qty) FILTER (WHERE qty_billed > qty) AS DECIMAL(29,2)) AS excess,
  count(*) FILTER (WHERE qty_billed > qty) / count(*) AS over_share
FROM quote_lines WHERE company_id = 1 AND qty IS NOT NULL AND qty_billed IS NOT NULL GROUP BY ALL"""

QUOTE_WIN_RATE_BY_SEGMENT_SQL = """WITH q AS (SELECT quote_id, max(CASE WHEN upper(rtrim(stage)) = 'GANHOU' THEN 1 ELSE 0 END) AS won
           FROM quotes WHERE company_id = 1 AND status = 1 GROUP BY quote_id),
l AS (SELECT upper(rtrim(segment)) AS segment, quote_id, qty FROM quote_lines WHERE company_id = 1)
SELECT segment, count(DISTINCT l.quote_id) AS quotes, count(DISTINCT l.quote_id) FILTER (WHERE won = 1) AS won,
  count(DISTINCT l.quote_id) FILTER (WHERE won = 1) / count(DISTINCT l.quote_id) AS win_rate,
  CAST(sum(qty) AS DECIMAL(28,2)) AS quoted_qty
FROM l JOIN q ON l.quote_id = q.quote_id GROUP BY segment"""

QUOTE_VERSION_CONFLICTS_SQL = """SELECT quote_id, count(*) AS versions, count(*) FILTER (WHERE status = 1) AS current_rows,
  coalesce(list_sort(list_distinct(list(upper(trim(stage))) FILTER (WHERE status = 1))), []) AS stages
FROM quotes WHERE company_id = 1 GROUP BY quote_id HAVING count(*) FILTER (WHERE status = 1) <> 1"""

QUOTE_CUSTOMER_NAME_MISMATCH_SQL = f"""WITH q AS (SELECT * FROM quotes WHERE company_id = 1 AND status = 1),
k AS (SELECT q.customer_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.company_id = 1 AND c.customer_id = q.customer_id)
         THEN 'no_customer'
       WHEN EXISTS (SELECT 1 FROM customers c WHERE c.company_id = 1 AND c.customer_id = q.customer_id
         AND c.customer_name = q.customer_name) THEN 'exact'
       WHEN EXISTS (SELECT 1 FROM customers c WHERE c.company_id = 1 AND c.customer_id = q.customer_id
         AND {_FOLD.format(x='c.customer_name')} = {_FOLD.format(x='q.customer_name')}) THEN 'case_or_space'
       ELSE 'different' END AS kind FROM q)
SELECT kind, count(*) AS quotes, count(DISTINCT customer_id) AS customers FROM k GROUP BY kind"""

CUSTOMER_NAME_CONFLICTS_SQL = f"""WITH d AS (SELECT DISTINCT customer_id, customer_name FROM customers
           WHERE company_id = 1 AND customer_name IS NOT NULL)
SELECT customer_id, count(*) AS names, list_sort(list(customer_name)) AS name_list,
  count(DISTINCT {_FOLD.format(x='customer_name')}) = 1 AS case_space_only
FROM d GROUP BY customer_id HAVING count(*) >= 2"""

WORK_ORDER_NUMBER_COLLISIONS_SQL = """WITH w AS (SELECT work_order_id, work_order_no,
  CASE WHEN trim(work_order_no) = '' THEN 0 WHEN regexp_full_match(trim(work_order_no), '[+-]?[0-9]+')
    THEN TRY_CAST(trim(work_order_no) AS INTEGER) END AS work_order_num
  FROM work_orders WHERE company_id = 1 AND work_order_no IS NOT NULL AND lower(substr(work_order_no, 1, 1)) <> 'e')
SELECT work_order_num, count(DISTINCT work_order_id) AS work_orders,
  list_sort(list(DISTINCT work_order_no)) AS raw_numbers
FROM w WHERE work_order_num IS NOT NULL GROUP BY work_order_num HAVING count(DISTINCT work_order_id) >= 2"""

WORK_ORDER_NC_RATE_BY_SEGMENT_SQL = """WITH w AS (SELECT w.work_order_id, upper(rtrim(ql.segment)) AS segment
  FROM work_orders w JOIN quote_lines ql ON w.quote_line_guid = ql.quote_line_guid
  WHERE w.company_id = 1 AND ql.company_id = 1 AND upper(rtrim(ql.segment)) <> 'MATERIAL DE CLIENTE')
SELECT segment, count(DISTINCT work_order_id) AS work_orders,
  count(DISTINCT work_order_id) FILTER (WHERE work_order_id IN
    (SELECT work_order_id FROM nonconformities WHERE company_id = 1)) AS with_nc,
  count(DISTINCT work_order_id) FILTER (WHERE work_order_id IN
    (SELECT work_order_id FROM nonconformities WHERE company_id = 1)) / count(DISTINCT work_order_id) AS rate
FROM w GROUP BY segment"""
