"""Streaming jobs over time entries read in arrival order.

Bookings arrive as Parquet files in a folder; the stream reads them in arrival
order, ``files_per_batch`` at a time (the number of files of one delivery). Resent copies repeat an entry_id and are
dropped; no booking is dropped for being late. For this a job stores the ids
that have arrived with their recording times, and compares a batch with those
recorded about the same time.

Results are committed per micro-batch into :class:`SnapshotTable` tables,
labelled with the batch id. After a restart Spark replays at most the last
uncommitted batch from its checkpoint; a batch whose id is already
committed is skipped, so no row is written twice and none is lost.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualimetry.config import DEFAULT, ModelConfig
from qualimetry.operators.joins import join_null_safe
from qualimetry.operators.sessions import day_sessions, merge_sessions
from qualimetry.sources.erp import ERP_SCHEMAS
from qualimetry.sources.snapshot_table import SnapshotTable

#: A resent copy is recorded at most so many days after its booking.
RESENT_DAYS = 3


def booking_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Time entries arriving as files in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(ERP_SCHEMAS["time_entries"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def new_bookings(batch: DataFrame, arrived: SnapshotTable) -> DataFrame:
    """The batch's bookings that are not in ``arrived`` yet, each entry_id once; resent copies are dropped.

    ``arrived`` holds the entry_id and recorded_ts of earlier batches' bookings.
    A copy is recorded within ``RESENT_DAYS`` of its booking, so only that part
    is read, and a booking counts however late it arrives.
    """
    # Dealt out by id first, so that each row is moved and sorted once.
    once = batch.repartition("entry_id").dropDuplicates(["entry_id"])
    snap = arrived.snapshot()
    if snap is None:
        return once
    at = F.col("recorded_ts")
    first, last, undated = batch.agg(F.min(at), F.max(at), F.count_if(at.isNull())).first()
    known = arrived.read(snap)
    if first is not None and not undated:
        margin = dt.timedelta(days=RESENT_DAYS)
        lo, hi = (F.lit(str(t)).cast("timestamp_ntz") for t in (first - margin, last + margin))
        known = known.where(at.isNull() | at.between(lo, hi))
    return once.join(known.select("entry_id"), "entry_id", "left_anti").select(batch.columns)


def remember(arrived: SnapshotTable, batch: DataFrame, batch_id: int) -> None:
    """Store which bookings a batch brought, after all that it leads to is committed."""
    append_once(arrived, batch.select("entry_id", "recorded_ts"), batch_id)


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Each entry_id once: its first arrival; resent copies are dropped.

    The ids seen so far stay in the state store, so a booking counts however
    late it arrives. That state grows by one id per booking; ``build_session``
    keeps it on the executors' disks.
    """
    return stream.dropDuplicates(["entry_id"])


def committed_batch(table: SnapshotTable) -> int:
    """Id of the last micro-batch committed to ``table``, -1 if none."""
    snap = table.snapshot()
    return int(snap.label) if snap is not None and snap.label is not None and snap.label.lstrip("-").isdigit() else -1


def run_to_end(query_df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append") -> None:
    """Run a stream over everything available now, calling ``handle`` per micro-batch."""
    q = (
        query_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def append_once(table: SnapshotTable, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch's rows unless that batch is already committed."""
    if batch_id > committed_batch(table):
        table.append(df, label=str(batch_id))


# --- dedupe -------------------------------------------------------------------


def stream_dedupe(spark: SparkSession, folder: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Append each booking's first arrival to a clean table; returns the table.

    The clean table itself tells which bookings have arrived: a batch is
    compared with the part of it recorded about the same time, so nothing else
    has to be remembered.
    """
    clean = SnapshotTable(spark, f"{out}/clean")

    def handle(df: DataFrame, batch_id: int) -> None:
        if batch_id > committed_batch(clean):
            clean.append(new_bookings(df, clean), label=str(batch_id))

    run_to_end(booking_stream(spark, folder, files_per_batch), handle, f"{out}/_checkpoint")
    return clean.read()


# --- enrichment with quarantine ---------------------------------------------------


def step_context(spark: SparkSession, steps: DataFrame, work_orders: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Per step id seen in either company: the company step's work order, or the reason it has none."""
    cid = config.company_id
    own = steps.where(F.col("company_id") == cid).select("step_id", "seq", "workstation", "work_order_id")
    wo = work_orders.where(F.col("company_id") == cid).select("work_order_id", "work_order_no", F.lit(True).alias("__wo"))
    # Step ids of the other company only; step ids do not repeat across companies.
    other = (
        steps.where(F.col("company_id") != cid).select("step_id").distinct()
        .join(own.select("step_id"), "step_id", "left_anti").withColumn("__other", F.lit(True))
    )
    return own.join(wo, "work_order_id", "left").unionByName(other, allowMissingColumns=True)


def stream_enrich(spark: SparkSession, folder: str, out: str, steps: DataFrame, work_orders: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """Bookings of the company joined to step and work order; others quarantined with a reason."""
    enriched = SnapshotTable(spark, f"{out}/enriched")
    quarantine = SnapshotTable(spark, f"{out}/quarantine")
    arrived = SnapshotTable(spark, f"{out}/arrived")
    context = step_context(spark, steps, work_orders).persist()
    stream = booking_stream(spark, folder, files_per_batch).where(F.col("company_id") == DEFAULT.company_id).select(
        "entry_id", "entry_ts", "minutes", "operator_id", "step_id", "recorded_ts"
    )
    reason = (
        F.when(F.col("work_order_id").isNull() & F.col("__other").isNotNull() & F.col("seq").isNull(), F.lit("step_other_company"))
        .when(F.col("seq").isNull(), F.lit("no_step"))
        .when(F.col("__wo").isNull(), F.lit("no_work_order"))
    )

    def handle(df: DataFrame, batch_id: int) -> None:
        if batch_id <= committed_batch(arrived):
            return
        tagged = new_bookings(df, arrived).join(context, "step_id", "left").withColumn("reason", reason).persist()
        good = tagged.where(F.col("reason").isNull()).select(
            "entry_id", "entry_ts", "minutes", "operator_id", "step_id", "seq", "workstation", "work_order_id", "work_order_no"
        )
        bad = tagged.where(F.col("reason").isNotNull()).select("entry_id", "step_id", "reason")
        append_once(enriched, good, batch_id)
        append_once(quarantine, bad, batch_id)
        remember(arrived, df, batch_id)
        tagged.unpersist()

    run_to_end(stream, handle, f"{out}/_checkpoint")
    context.unpersist()
    return enriched.read()


# --- daily totals with a late side table -------------------------------------------


def stream_daily_bookings(spark: SparkSession, folder: str, out: str, late_after_days: int = 7, files_per_batch: int = 1) -> DataFrame:
    """Daily booking totals per company; bookings recorded more than ``late_after_days`` late go aside.

    Each micro-batch's partial totals are added to the stored totals of the
    days it touches, in one commit per batch.
    """
    totals = SnapshotTable(spark, f"{out}/totals")
    late_table = SnapshotTable(spark, f"{out}/late")
    arrived = SnapshotTable(spark, f"{out}/arrived")
    is_late = F.col("recorded_ts") > F.col("entry_ts") + F.make_dt_interval(days=F.lit(late_after_days))
    keys = ["company_id", "entry_date"]

    def handle(df: DataFrame, batch_id: int) -> None:
        if batch_id <= committed_batch(arrived):
            return
        append_once(late_table, new_bookings(df.where(is_late), arrived), batch_id)
        if batch_id > committed_batch(totals):
            # The totals need no text, which would make it dearer to drop copies.
            new = new_bookings(df.select("entry_id", "company_id", "entry_ts", "minutes", "recorded_ts"), arrived).withColumn("__late", is_late)
            partial = new.groupBy("company_id", F.to_date("entry_ts").alias("entry_date")).agg(
                F.count_if(~F.col("__late")).alias("bookings"),
                F.coalesce(F.sum(F.when(~F.col("__late"), F.col("minutes"))), F.lit(0)).alias("minutes"),
                F.count_if(F.col("__late")).alias("late_rows"),
            )
            stored = totals.read() if totals.snapshot() else partial.limit(0)
            merged = stored.unionByName(partial).groupBy(*keys).agg(
                F.sum("bookings").alias("bookings"), F.sum("minutes").alias("minutes"), F.sum("late_rows").alias("late_rows")
            )
            totals.overwrite(merged, label=str(batch_id))
        remember(arrived, df, batch_id)

    run_to_end(booking_stream(spark, folder, files_per_batch), handle, f"{out}/_checkpoint")
    return totals.read()


# --- hourly windows joined to a static step table --------------------------------------


def stream_workstation_hours(spark: SparkSession, folder: str, out: str, steps: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """One-hour tumbling windows of bookings per workstation, updated in place as late rows arrive.

    Each batch appends its bookings with their workstation and window, then
    the months it books on are counted anew from those and replaced in the
    stored table. No booking is dropped for lateness, and no set of operators
    is carried along per window.
    """
    result = SnapshotTable(spark, f"{out}/windows", partitioned=True)
    booked = SnapshotTable(spark, f"{out}/booked")
    own_steps = steps.where(F.col("company_id") == DEFAULT.company_id).select("step_id", "workstation")
    stream = booking_stream(spark, folder, files_per_batch).where(F.col("company_id") == DEFAULT.company_id).select(
        "entry_id", "step_id", "operator_id", "entry_ts", "minutes", "recorded_ts"
    )
    month = F.trunc("window_start", "month")

    def handle(df: DataFrame, batch_id: int) -> None:
        if batch_id <= committed_batch(result):
            return
        if batch_id > committed_batch(booked):
            placed = new_bookings(df, booked).join(own_steps, "step_id").select(
                "entry_id", "recorded_ts", "workstation", F.window("entry_ts", "1 hour")["start"].cast("timestamp_ntz").alias("window_start"),
                "operator_id", "minutes",
            )
            booked.append(placed, label=str(batch_id))
        months = [r[0] for r in df.select(F.trunc("entry_ts", "month")).distinct().collect() if r[0] is not None]
        start = F.col("window_start")
        counted = booked.read()
        if months:
            # The bounds let the scan pass over files of other times.
            end = (max(months) + dt.timedelta(days=31)).replace(day=1)
            counted = counted.where((start >= F.lit(min(months)).cast("timestamp_ntz")) & (start < F.lit(end).cast("timestamp_ntz")))
        windows = counted.where(month.isin(months)).groupBy("workstation", "window_start").agg(
            F.count(F.lit(1)).alias("bookings"), F.sum("minutes").alias("minutes"), F.count_distinct("operator_id").alias("operators")
        )
        result.replace_parts(windows, month, [str(m) for m in months], label=str(batch_id))

    run_to_end(stream, handle, f"{out}/_checkpoint")
    return result.read()


# --- stateful alerts ---------------------------------------------------------------

TOTALS_SCHEMA = "operator_id bigint, entry_date date, total bigint, alerted boolean"


def stream_first_booking_alerts(spark: SparkSession, folder: str, out: str, steps: DataFrame, work_orders: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """One alert per work order, raised by its first booking to arrive (recorded_ts, then entry_id).

    The alerts raised so far are the only memory: each batch is reduced to one
    booking per work order, map-side first, so a catch-all order with very
    many bookings costs no more than any other.
    """
    alerts = SnapshotTable(spark, f"{out}/alerts")
    cid = DEFAULT.company_id
    ctx = steps.where(F.col("company_id") == cid).select("step_id", "work_order_id").join(
        work_orders.where(F.col("company_id") == cid).select("work_order_id", "work_order_no"), "work_order_id"
    )
    stream = booking_stream(spark, folder, files_per_batch).where(F.col("company_id") == cid).join(ctx, "step_id")
    booking = F.struct("recorded_ts", "entry_id", "entry_ts", "work_order_no")

    def handle(df: DataFrame, batch_id: int) -> None:
        if batch_id <= committed_batch(alerts):
            return
        first = df.groupBy("work_order_id").agg(F.min(booking).alias("b")).select(
            "work_order_id", "b.work_order_no", "b.entry_id", "b.entry_ts", "b.recorded_ts"
        )
        if alerts.snapshot() is not None:
            first = first.join(alerts.read().select("work_order_id"), "work_order_id", "left_anti")
        alerts.append(first, label=str(batch_id))

    run_to_end(stream, handle, f"{out}/_checkpoint")
    return alerts.read()


def stream_operator_overtime_alerts(
    spark: SparkSession, folder: str, out: str, limit_minutes: int = 600, files_per_batch: int = 1
) -> DataFrame:
    """Alert once per operator and day when the arrived minutes first exceed ``limit_minutes``.

    The minutes arrived so far are stored per operator and day, in parts by
    month. A batch reads and replaces the months it books on. Its alerts are
    committed first, so a batch replayed after a stop in between finds the
    totals it started from.
    """
    alerts = SnapshotTable(spark, f"{out}/alerts")
    totals = SnapshotTable(spark, f"{out}/totals", partitioned=True)
    keys = ["operator_id", "entry_date"]
    month = F.trunc("entry_date", "month")
    stream = (
        first_arrivals(booking_stream(spark, folder, files_per_batch))
        .where((F.col("company_id") == DEFAULT.company_id) & F.col("operator_id").isNotNull())
        .select("operator_id", F.to_date("entry_ts").alias("entry_date"), "entry_id", "recorded_ts", F.coalesce("minutes", F.lit(0)).alias("minutes"))
    )
    arrival = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("recorded_ts"), F.asc_nulls_last("entry_id"))

    def handle(df: DataFrame, batch_id: int) -> None:
        if batch_id <= committed_batch(totals):
            return
        df = df.persist()
        months = [r[0] for r in df.select(month.cast("string")).distinct().collect()]
        snap = totals.snapshot()
        stored = totals.read(snap, months) if snap else spark.createDataFrame([], TOTALS_SCHEMA)
        running = F.coalesce("total", F.lit(0)) + F.sum("minutes").over(arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        booked = join_null_safe(df, stored, keys, "left").select(
            *keys, "entry_id", "recorded_ts", "alerted", running.alias("minutes_at_alert"), F.row_number().over(arrival).alias("nth")
        )
        crossing = booked.where((F.col("minutes_at_alert") > limit_minutes) & ~F.coalesce("alerted", F.lit(False)))
        raised = crossing.groupBy(*keys).agg(F.min(F.struct("nth", "entry_id", "recorded_ts", "minutes_at_alert")).alias("first")).select(
            *keys, "first.entry_id", "first.recorded_ts", "first.minutes_at_alert"
        ).persist()
        append_once(alerts, raised, batch_id)
        arrived = df.groupBy(*keys).agg(F.sum("minutes").alias("total"), F.lit(False).alias("alerted"))
        marks = raised.select(*keys, F.lit(0).cast("bigint").alias("total"), F.lit(True).alias("alerted"))
        updated = stored.unionByName(arrived).unionByName(marks).groupBy(*keys).agg(
            F.sum("total").alias("total"), F.bool_or("alerted").alias("alerted")
        )
        totals.replace_parts(updated, month, months, label=str(batch_id))
        raised.unpersist()
        df.unpersist()

    run_to_end(stream, handle, f"{out}/_checkpoint")
    return alerts.read()


# --- operator sessions ------------------------------------------------------------------


def stream_operator_sessions(spark: SparkSession, folder: str, out: str, gap_hours: int = 2, files_per_batch: int = 1) -> DataFrame:
    """Session windows of each operator's bookings, merged as bookings arrive.

    A batch's bookings form sessions by day, which are merged with each other and
    the stored ones within the gap. A late booking that bridges two sessions joins
    them, so the result does not depend on how the stream was batched. Sessions
    are stored by the month they start in, and a batch replaces only the months
    with sessions that its own can reach.
    """
    result = SnapshotTable(spark, f"{out}/sessions", partitioned=True)
    arrived = SnapshotTable(spark, f"{out}/arrived")
    gap = gap_hours * 3600
    reach = F.make_dt_interval(secs=F.lit(gap))
    month = F.trunc("session_start", "month")
    stream = booking_stream(spark, folder, files_per_batch).where(
        (F.col("company_id") == DEFAULT.company_id) & F.col("operator_id").isNotNull()
    ).select("operator_id", "entry_id", "entry_ts", "minutes", "recorded_ts")

    def handle(df: DataFrame, batch_id: int) -> None:
        if batch_id <= committed_batch(arrived):
            return
        if batch_id > committed_batch(result):
            around = F.explode(F.array(F.trunc(F.col("entry_ts") - reach, "month"), F.trunc(F.col("entry_ts") + reach, "month")))
            months = {r[0] for r in df.select(around).distinct().collect() if r[0] is not None}
            found = day_sessions(new_bookings(df, arrived), ["operator_id"], "entry_ts", "entry_id", gap, "minutes")
            snap = result.snapshot()
            if snap:
                # A stored session may reach into these months from an earlier one.
                until = F.trunc(F.col("session_end") + reach, "month")
                over = result.read(snap).where((until > month) & (until >= F.lit(min(months, default=None))))
                months |= {r[0] for r in over.select(month).distinct().collect()}
                found = result.read(snap, map(str, months)).unionByName(found)
            merged = merge_sessions(found, ["operator_id"], gap)
            result.replace_parts(merged, month, [str(m) for m in months], label=str(batch_id))
        remember(arrived, df, batch_id)

    run_to_end(stream, handle, f"{out}/_checkpoint")
    return result.read().select("operator_id", "session_start", "session_end", "entries", "minutes")
