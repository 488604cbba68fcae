"""One chronological event log per ordered quote line, from the quote through the shop floor to the invoice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualimetry.operators.asof import hour_number
from qualimetry.operators.filters import filter_excluded_segment
from qualimetry.plans.shop_floor import unique_entries
from qualimetry.plans.storage import new_run_dir
from qualimetry.sources.erp import ErpSource
from qualimetry.sources.snapshot_table import SnapshotTable

#: In the order in which events of one time are listed.
ACTIVITIES = ("quoted", "ordered", "booked", "nc_opened", "nc_concluded", "invoiced")


def order_events(src: ErpSource) -> DataFrame:
    """(``quote_line_guid``, ``event_ts``, ``__order``, ``source_id``) of every quote line that has a work order."""
    lines = filter_excluded_segment(src.company("quote_lines"), config=src.config).select("quote_line_guid", "quote_id")
    orders = src.company("work_orders").select("work_order_id", "quote_line_guid", "created_ts").join(lines.select("quote_line_guid"), "quote_line_guid")
    cases = lines.join(orders.select("quote_line_guid").distinct(), "quote_line_guid")
    by_order = orders.select("work_order_id", "quote_line_guid")
    steps = src.company("process_steps").select("step_id", "work_order_id").join(by_order, "work_order_id").select("step_id", "quote_line_guid")
    bookings = unique_entries(src.company("time_entries").select("entry_id", "step_id", "entry_ts"))
    ncs = src.company("nonconformities").join(by_order, "work_order_id")
    billed = src.company("invoice_lines").where("quote_line_guid IS NOT NULL").select("invoice_no", "quote_line_guid").distinct()
    billed = billed.join(cases.select("quote_line_guid"), "quote_line_guid").join(src.company("invoices").select("invoice_no", "issued_ts"), "invoice_no")
    events = {
        "quoted": (src.company("quotes").select("quote_id", "created_ts").join(cases, "quote_id"), "created_ts", "quote_id"),
        "ordered": (orders, "created_ts", "work_order_id"),
        "booked": (bookings.join(steps, "step_id"), "entry_ts", "entry_id"),
        "nc_opened": (ncs, "opened_ts", "nc_id"),
        "nc_concluded": (ncs, "concluded_ts", "nc_id"),
        "invoiced": (billed, "issued_ts", "invoice_no"),
    }
    parts = [
        df.where(F.col(ts).isNotNull()).select("quote_line_guid", F.col(ts).alias("event_ts"), F.lit(ACTIVITIES.index(name)).alias("__order"), F.col(key).alias("source_id"))
        for name, (df, ts, key) in events.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def numbered_events(events: DataFrame) -> DataFrame:
    """Events numbered within their quote line, with the hours since the one before.

    A line may hold a large share of all bookings. Its events are put in order
    hour by hour, each hour on its own; the hours before are known from their
    counts and last times.
    """
    events = events.withColumn("__hour", hour_number("event_ts"))
    hours = events.groupBy("quote_line_guid", "__hour").agg(F.count(F.lit(1)).alias("__n"), F.max("event_ts").alias("__last"))
    earlier = Window.partitionBy("quote_line_guid").orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("quote_line_guid", "__hour", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"), F.max("__last").over(earlier).alias("__last"))
    within = Window.partitionBy("quote_line_guid", "__hour").orderBy("event_ts", "__order", "source_id")
    previous = F.coalesce(F.lag("event_ts").over(within), F.col("__last"))
    seconds = lambda ts: F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) * 86_400.0 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts).cast("double")
    return events.join(hours, ["quote_line_guid", "__hour"]).withColumn("__previous", previous).select(
        "quote_line_guid",
        (F.col("__before") + F.row_number().over(within)).alias("event_no"),
        "event_ts",
        F.element_at(F.array(*map(F.lit, ACTIVITIES)), F.col("__order") + 1).alias("activity"),
        "source_id",
        ((seconds(F.col("event_ts")) - seconds(F.col("__previous"))) / 3600).alias("wait_hours"),
    )


def order_event_log(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build the event log, store it as a table at ``target`` and return the stored rows."""
    table = SnapshotTable(spark, target or new_run_dir(spark, "order_event_log"))
    table.overwrite(numbered_events(order_events(ErpSource(spark, source))))
    return table.read()


# --- reference SQL (DuckDB) -------------------------------------------------

ORDER_EVENT_LOG_SQL = """WITH w AS (SELECT o.* FROM work_orders o JOIN quote_lines ql ON ql.quote_line_guid = o.quote_line_guid AND ql.company_id = 1
  WHERE o.company_id = 1 AND upper(rtrim(ql.segment)) <> 'MATERIAL DE CLIENTE'),
c AS (SELECT quote_line_guid AS g, quote_id FROM quote_lines WHERE quote_line_guid IN (SELECT quote_line_guid FROM w)),
n AS (SELECT w.quote_line_guid AS g, nc.* FROM nonconformities nc JOIN w ON w.work_order_id = nc.work_order_id WHERE nc.company_id = 1),
e AS (SELECT g, created_ts AS t, 1 AS k, 'quoted' AS activity, q.quote_id AS i FROM c JOIN quotes q ON q.quote_id = c.quote_id AND q.company_id = 1
  UNION ALL SELECT quote_line_guid, created_ts, 2, 'ordered', work_order_id FROM w
  UNION ALL SELECT DISTINCT w.quote_line_guid, te.entry_ts, 3, 'booked', te.entry_id FROM time_entries te JOIN process_steps ps ON ps.step_id = te.step_id AND ps.company_id = 1
    JOIN w ON w.work_order_id = ps.work_order_id WHERE te.company_id = 1
  UNION ALL SELECT g, opened_ts, 4, 'nc_opened', nc_id FROM n UNION ALL SELECT g, concluded_ts, 5, 'nc_concluded', nc_id FROM n
  UNION ALL SELECT DISTINCT c.g, v.issued_ts, 6, 'invoiced', v.invoice_no FROM invoice_lines il JOIN c ON c.g = il.quote_line_guid
    JOIN invoices v ON v.invoice_no = il.invoice_no AND v.company_id = 1 WHERE il.company_id = 1)
SELECT g AS quote_line_guid, row_number() OVER s AS event_no, t AS event_ts, activity, i AS source_id,
  (epoch_us(t) - epoch_us(lag(t) OVER s)) / 3600000000 AS wait_hours
FROM e WHERE t IS NOT NULL WINDOW s AS (PARTITION BY g ORDER BY t, k, i)"""
