"""Membership tests and one-row-per-key lookups.

The invoice fact's correlated ``TOP 1`` lookups are rewritten as tables with
one row per key, each joined once; the choice among several candidates is
made deterministic (lowest id or GUID). Aggregating before the join keeps a
hot key (a very common item code) from multiplying work on the probe side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_aware_not_in(df: DataFrame, column: str, values: DataFrame, value_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NOT IN the ``value_column`` list, with SQL NULL logic.

    One NULL in the list rejects every row; a NULL in ``column`` passes only
    when the list is empty. Both rules depend on two numbers about the list
    (does it hold a NULL, is it empty), computed first by one small
    aggregate; the rows themselves go through a plain anti join, shuffled or
    broadcast by size. Nothing large is broadcast or collected.
    """
    v = F.col(value_column)
    summary = values.agg(F.max(v.isNull().cast("int")).alias("has_null"), F.count(F.lit(1)).alias("n")).first()
    if summary["has_null"] == 1:
        return df.limit(0)
    keyed = values.where(v.isNotNull()).select(v.alias("__value"))
    kept = df.join(keyed, df[column] == keyed["__value"], "left_anti")
    return kept if summary["n"] == 0 else kept.where(F.col(column).isNotNull())


def first_billing_order(billing_orders: DataFrame, active_status: int) -> DataFrame:
    """Per invoice number, the lowest active billing order id."""
    return (
        billing_orders.where((F.col("status") == F.lit(active_status)) & F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.min("billing_order_id").alias("billing_order_id"))
    )


def item_work_order_lookup(work_orders: DataFrame, is_production: "F.Column") -> DataFrame:
    """Per item code made by some work order: the number of its lowest-id production order.

    Every item that has any work order gets a row (structural ones count for
    membership); ``fallback_work_order_no`` is NULL when the item has only
    structural orders.
    """
    return work_orders.groupBy("item_code").agg(
        F.min(F.when(is_production, F.struct("work_order_id", "work_order_no")))["work_order_no"].alias(
            "fallback_work_order_no"
        )
    )


def item_quote_line_lookup(quote_lines: DataFrame) -> DataFrame:
    """Per item code, quoted and billed quantity of its quote line with the lowest GUID."""
    first = F.min(F.struct("quote_line_guid", "qty", "qty_billed"))
    return (
        quote_lines.where(F.col("item_code").isNotNull())
        .groupBy("item_code")
        .agg(first.alias("__first"))
        .select(
            "item_code",
            F.col("__first.qty").alias("fallback_qty"),
            F.col("__first.qty_billed").alias("fallback_qty_billed"),
        )
    )
