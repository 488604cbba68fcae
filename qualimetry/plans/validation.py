"""Data rules the quality model relies on, counted per rule on the raw extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.functions.text import is_bad_cost_text, is_bad_score_text, is_structural
from qualimetry.sources.erp import ErpSource


def validate_erp_sources_df(src: ErpSource) -> DataFrame:
    """One row per rule with the number of company rows (or ids) that break it; 0 rows still listed."""
    cfg = src.config
    wo = src.company("work_orders")
    ncs = src.company("nonconformities")
    steps = src.company("process_steps").select("step_id")
    bad_number = (
        F.col("work_order_no").isNotNull()
        & ~is_structural("work_order_no", cfg.structural_prefix)
        & is_bad_score_text("work_order_no")
    )
    bad_score = is_bad_score_text("score1_text") | is_bad_score_text("score2_text") | is_bad_score_text("score3_text")
    counts = [
        ("wo_number_not_integer", "work_orders", wo.agg(F.count_if(bad_number))),
        ("score_not_integer", "nonconformities", ncs.agg(F.count_if(bad_score))),
        ("cost_not_number", "nonconformities", ncs.agg(F.count_if(is_bad_cost_text("cost_text")))),
        (
            "te_unknown_step", "time_entries",
            src.company("time_entries").groupBy("step_id").agg(F.count(F.lit(1)).alias("n"))
            .join(steps, "step_id", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0))),
        ),
        (
            "nc_unknown_work_order", "nonconformities",
            ncs.join(wo.select("work_order_id"), "work_order_id", "left_anti").agg(F.count(F.lit(1))),
        ),
        (
            "customer_id_many_names", "customers",
            src.company("customers").groupBy("customer_id").agg(F.count_distinct("customer_name").alias("k"))
            .agg(F.count_if(F.col("k") > 1)),
        ),
        (
            "quote_id_many_current", "quotes",
            src.company("quotes").groupBy("quote_id").agg(F.count_if(F.col("status") == cfg.current_status).alias("k"))
            .agg(F.count_if(F.col("k") > 1)),
        ),
        ("ref_null", "invoice_refs", src.company("invoice_refs").agg(F.count_if(F.col("referenced_invoice_no").isNull()))),
    ]
    parts = [
        df.toDF("v").select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.col("v").cast("bigint").alias("violations"))
        for rule, table, df in counts
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_erp_sources(spark: SparkSession, source: str) -> DataFrame:
    """Counts of company rows breaking each data rule of the quality model."""
    return validate_erp_sources_df(ErpSource(spark, source))


VALIDATE_ERP_SOURCES_SQL = """WITH wo AS (SELECT * FROM work_orders WHERE company_id = 1),
nc AS (SELECT * FROM nonconformities WHERE company_id = 1)
SELECT 'wo_number_not_integer' AS rule, 'work_orders' AS table_name, count(*) AS violations FROM wo
  WHERE work_order_no IS NOT NULL AND lower(substr(work_order_no, 1, 1)) <> 'e' AND trim(work_order_no) <> ''
    AND NOT regexp_full_match(trim(work_order_no), '-?[0-9]+')
UNION ALL SELECT 'score_not_integer', 'nonconformities', count(*) FROM nc WHERE
  (score1_text IS NOT NULL AND trim(score1_text) <> '' AND NOT regexp_full_match(trim(score1_text), '-?[0-9]+'))
  OR (score2_text IS NOT NULL AND trim(score2_text) <> '' AND NOT regexp_full_match(trim(score2_text), '-?[0-9]+'))
  OR (score3_text IS NOT NULL AND trim(score3_text) <> '' AND NOT regexp_full_match(trim(score3_text), '-?[0-9]+'))
UNION ALL SELECT 'cost_not_number', 'nonconformities', count(*) FROM nc WHERE cost_text IS NOT NULL
  AND trim(translate(cost_text, ',.', '.')) <> ''
  AND NOT regexp_full_match(trim(translate(cost_text, ',.', '.')), '-?[0-9]+([.][0-9]+)?')
UNION ALL SELECT 'te_unknown_step', 'time_entries', count(*) FROM time_entries t WHERE company_id = 1
  AND NOT EXISTS (SELECT 1 FROM process_steps p WHERE p.company_id = 1 AND p.step_id = t.step_id)
UNION ALL SELECT 'nc_unknown_work_order', 'nonconformities', count(*) FROM nc
  WHERE work_order_id IS NULL OR work_order_id NOT IN (SELECT work_order_id FROM wo)
UNION ALL SELECT 'customer_id_many_names', 'customers', count(*) FROM (SELECT customer_id FROM customers
  WHERE company_id = 1 GROUP BY customer_id HAVING count(DISTINCT customer_name) > 1)
UNION ALL SELECT 'quote_id_many_current', 'quotes', count(*) FROM (SELECT quote_id FROM quotes
  WHERE company_id = 1 GROUP BY quote_id HAVING count(*) FILTER (WHERE status = 1) > 1)
UNION ALL SELECT 'ref_null', 'invoice_refs', count(*) FROM invoice_refs
  WHERE company_id = 1 AND referenced_invoice_no IS NULL"""
