"""Storing the reporting model and keeping stored facts current.

Every job writes through :class:`SnapshotTable`, so each change is one
atomic commit and a job stopped part-way can be started again: work already
committed is recognised by its commit label and not repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.functions.dates import month_parts, month_start
from qualimetry.operators.joins import join_null_safe
from qualimetry.plans.dimensions import (
    DIM_CUSTOMERS_SQL,
    DIM_SEGMENTS_SQL,
    dim_calendar_df,
    dim_customers_df,
    dim_segments_df,
)
from qualimetry.plans.facts import fact_invoice_lines_df, fact_nonconformities_df, fact_work_orders_df
from qualimetry.plans.kpis import _FACTS_SQL, DIM_CALENDAR_SQL
from qualimetry.plans.model import QualityModel
from qualimetry.plans.nc_reports import quarantine_nc_numeric_text_df
from qualimetry.plans.storage import new_run_dir, shared_dir
from qualimetry.plans.validation import validate_erp_sources_df
from qualimetry.sources.erp import ERP_SCHEMAS, ErpSource
from qualimetry.sources.snapshot_table import SnapshotTable

# Date column whose month partitions each stored fact.
FACT_MONTH_COLUMN = {
    "fact_invoice_lines": "issued_date",
    "fact_work_orders": "first_entry_date",
    "fact_nonconformities": "opened_date",
}
MODEL_TABLES = (
    "dim_segments", "dim_customers", "fact_invoice_lines", "fact_work_orders", "fact_nonconformities", "dim_calendar",
)
#: Tables whose changes a refresh reports.
REFRESHED_TABLES = (*MODEL_TABLES, "quarantine_nc_numeric_text")


def month_part(date_column: str) -> Column:
    """Partition value of a row: the first day of its month, NULL dates in their own part."""
    return month_start(date_column)


def model_table(spark: SparkSession, target: str, name: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{target}/{name}", partitioned=name in FACT_MONTH_COLUMN)


def _model_frames(src: ErpSource) -> dict[str, DataFrame]:
    model = QualityModel(src)
    return {
        "dim_segments": dim_segments_df(src),
        "dim_customers": dim_customers_df(src),
        "fact_invoice_lines": fact_invoice_lines_df(src),
        "fact_work_orders": fact_work_orders_df(src, sort=False),
        "fact_nonconformities": fact_nonconformities_df(src),
        "dim_calendar": dim_calendar_df(model),
        "validation_report": validate_erp_sources_df(src),
        "quarantine_nc_numeric_text": quarantine_nc_numeric_text_df(src),
    }


def extract_label(spark: SparkSession, source: str) -> str:
    """Changes whenever a file of the extract does: a digest of all files' names, sizes and times.

    Only the file listing is looked at, never the files.
    """
    tables = [f"{source.rstrip('/')}/{name}.parquet" for name in ERP_SCHEMAS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables).select("path", "length", "modificationTime")
    inside = F.regexp_extract("path", r"[^/]+\.parquet(/.*)?$", 0)
    return f"extract-{files.agg(F.bit_xor(F.xxhash64(inside, 'length', 'modificationTime'))).first()[0]}"


def publish_model(
    spark: SparkSession, source: str | ErpSource, target: str, build: str | None = None
) -> DataFrame:
    """Store the dimensions, facts and calendar, the validation report and the quarantined NC texts under ``target``.

    Facts are partitioned by the month of their date, dimensions are not.
    Each table is one commit labelled with ``build``, by default a digest of
    the extract's file listing; a rerun of the same build skips tables already
    committed, so a stopped run restarted ends with the same tables and
    counts, and another extract replaces every table. Returns the stored row
    count of each model table.
    """
    src = source if isinstance(source, ErpSource) else ErpSource(spark, source)
    build = build or extract_label(spark, src.root)
    frames = _model_frames(src)
    for name, df in frames.items():
        table = model_table(spark, target, name)
        snap = table.snapshot()
        if snap is not None and snap.label == build:
            continue
        if name == "dim_calendar":
            df = dim_calendar_df(QualityModel.from_path(spark, target))  # its span comes from the facts just stored
        part = FACT_MONTH_COLUMN.get(name)
        table.overwrite(df, month_part(part) if part else None, label=build)
    return stored_counts(spark, target)


def multiset_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows before and after, and how many only one of them holds, repeated rows counted and nulls equal.

    Equal rows meet in one grouping over all columns, so both sides are read once.
    """
    sides = before.withColumn("__old", F.lit(1)).unionByName(after.withColumn("__new", F.lit(1)), allowMissingColumns=True)
    per_row = sides.groupBy(*after.columns).agg(F.count("__old").alias("__old"), F.count("__new").alias("__new"))
    more = F.col("__new") - F.col("__old")
    sums = {"rows_before": F.col("__old"), "rows_after": F.col("__new"), "added": F.greatest(more, F.lit(0)), "removed": F.greatest(-more, F.lit(0))}
    return per_row.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in sums.items()])


def refresh_model(spark: SparkSession, source: str | ErpSource, target: str, build: str | None = None) -> DataFrame:
    """Publish a newer extract over the model at ``target``; per stored table, what changed.

    The versions found at the start are noted in ``target`` until the refresh
    is through, so one that was stopped and started again still compares with
    the model as it was before. Refreshing from the same extract once more
    changes nothing.
    """
    src = source if isinstance(source, ErpSource) else ErpSource(spark, source)
    build = build or extract_label(spark, src.root)
    noted = SnapshotTable(spark, f"{target}/refreshes")
    running = noted.snapshot()
    if running is None or running.label != build:
        found = {name: model_table(spark, target, name).snapshot() for name in REFRESHED_TABLES}
        noted.overwrite(spark.createDataFrame([(n, s and s.version) for n, s in found.items()], "table_name string, version int"), label=build)
    versions = dict(noted.read().collect())
    publish_model(spark, src, target, build)
    report = None
    for name, version in versions.items():
        table = model_table(spark, target, name)
        after = table.read()
        before = after.limit(0) if version is None else table.read(table.snapshot(version))
        changes = multiset_changes(before, after).select(F.lit(name).alias("table_name"), "*")
        report = changes if report is None else report.unionByName(changes)
    noted.overwrite(noted.read(), label=f"{build} done")
    return report


def stored_counts(spark: SparkSession, target: str) -> DataFrame:
    """Row count of each committed model table under ``target``."""
    parts = []
    for name in MODEL_TABLES:
        table = model_table(spark, target, name)
        if table.snapshot() is None:
            continue
        parts.append(table.read().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_quality_model(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build and store the whole reporting model; one row per stored table with its row count."""
    return publish_model(spark, source, target or new_run_dir(spark, "publish_quality_model"))


# --- month replacement ------------------------------------------------------


def rebuild_nc_months(src: ErpSource, table: SnapshotTable, first: str, last: str) -> int:
    """Rebuild the stored NC fact for opening months ``first``..``last`` only; other months stay.

    Only NCs opened in those months are rebuilt, and the commit replaces
    exactly those month parts, so running it twice gives the same state.
    """
    parts = month_parts(first, last)
    lo = dt.date.fromisoformat(parts[0])
    hi = dt.date.fromisoformat(month_parts(last, last)[0])
    hi_next = dt.date(hi.year + (hi.month == 12), hi.month % 12 + 1, 1)
    ncs = src.company("nonconformities").where(
        (F.col("opened_ts") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("opened_ts") < F.lit(hi_next).cast("timestamp_ntz"))
    )
    rebuilt = fact_nonconformities_df(src, ncs)
    return table.replace_parts(rebuilt, month_part("opened_date"), parts, label=f"months {first}..{last}")


def stored_month_summary(table: SnapshotTable) -> DataFrame:
    """Rows and cost per stored opening month, NULL month included."""
    return table.read().groupBy(month_part("opened_date").alias("opened_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("cost").cast("decimal(38,4)").alias("cost_sum")
    )


# --- merges by key ----------------------------------------------------------

MERGE_BUCKETS = 64


def key_bucket(key: str, buckets: int = MERGE_BUCKETS) -> Column:
    """Storage part of a key value: a hash bucket, so a merge rewrites only buckets it touches."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))


def keyed_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, root, partitioned=True)


def classify_keys(previous: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Per key value: 'new', 'gone', 'changed' or 'same', comparing each key's rows as multisets.

    The comparison is exact: rows of one side missing from the other (with
    their multiplicity) come from ``exceptAll`` in both directions.
    """
    sides = previous.select(key, F.lit(1).alias("__p"), F.lit(None).cast("int").alias("__n")).unionByName(
        new.select(key, F.lit(None).cast("int").alias("__p"), F.lit(1).alias("__n"))
    ).groupBy(key).agg(F.max("__p").alias("__p"), F.max("__n").alias("__n"))
    diff = (
        previous.exceptAll(new).select(key).unionByName(new.exceptAll(previous).select(key))
        .distinct().withColumn("__d", F.lit(1))
    )
    both = join_null_safe(sides, diff, [key], "left")
    action = (
        F.when(F.col("__p").isNull(), F.lit("new"))
        .when(F.col("__n").isNull(), F.lit("gone"))
        .when(F.col("__d") == 1, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return both.select(key, action.alias("action"))


def merge_by_key(
    table: SnapshotTable, new: DataFrame, key: str, buckets: Iterable[int] | None = None, label: str = "merged"
) -> dict[str, int]:
    """Merge ``new`` into the stored keyed table: new and changed keys replace, gone keys leave.

    Only hash buckets holding a touched key are rewritten; the others stay
    as stored. With ``buckets`` only keys of those buckets take part (a slice
    of a larger merge) and only they are read. Returns the number of distinct
    keys per action.
    """
    shared_dir(new.sparkSession)
    if buckets is None:
        previous = table.read()
    else:
        buckets = list(buckets)
        previous, new = table.read(parts=map(str, buckets)), new.where(key_bucket(key).isin(buckets))
    # Reliable checkpoints in the shared folder: the new rows and the comparison are both read several times below.
    new = new.checkpoint()
    actions = classify_keys(previous, new, key).checkpoint()
    counts = {r.action: r.n for r in actions.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
    touched = actions.where(F.col("action") != "same").select(key, "action")
    changed = [str(r[0]) for r in touched.select(key_bucket(key)).distinct().collect()]
    kept = join_null_safe(table.read(parts=changed), touched.select(key), [key], "left_anti")
    incoming = join_null_safe(new, touched.where(F.col("action").isin("new", "changed")).select(key), [key], "left_semi")
    # With no touched bucket this commits no rows and only records the label.
    table.replace_parts(kept.unionByName(incoming), key_bucket(key), changed, label=label)
    return {a: int(counts.get(a, 0)) for a in ("new", "changed", "same", "gone")}


def merge_slice(table: SnapshotTable, new: DataFrame, key: str, merge_id: str, number: int, slices: int = 10) -> None:
    """One slice of a merge: every ``slices``-th hash bucket, committed with the label ``merge_id:number``."""
    merge_by_key(table, new, key, range(number, MERGE_BUCKETS, slices), label=f"{merge_id}:{number}")


def merge_in_slices(table: SnapshotTable, new: DataFrame, key: str, merge_id: str, slices: int = 10) -> int:
    """Apply a merge in ``slices`` slices of hash buckets, one commit each, resumable.

    A restart reads the label of the latest commit and continues with the
    next slice, so no slice is applied twice or skipped. Returns the number
    of committed slices.
    """
    snap = table.snapshot()
    done = 0
    if snap is not None and snap.label and snap.label.startswith(merge_id + ":"):
        done = int(snap.label.split(":")[1]) + 1
    shared_dir(new.sparkSession)
    new = new.checkpoint()
    for i in range(done, slices):
        merge_slice(table, new, key, merge_id, i, slices)
    return slices


def action_report(counts: dict[str, int], names: dict[str, str], count_column: str, spark: SparkSession) -> DataFrame:
    rows = [(names[a], counts[a]) for a in ("new", "changed", "same", "gone")]
    return spark.createDataFrame(rows, f"action string, {count_column} bigint")


# --- incremental work-order fact ------------------------------------------------

WORK_ORDER_KEYS = ("work_order_num", "title", "segment", "customer_id", "customer_name")


def _group_bucket() -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in WORK_ORDER_KEYS]), F.lit(MERGE_BUCKETS))


def upsert_first_entries(table: SnapshotTable, groups: DataFrame, label: str) -> None:
    """Upsert work-order groups keeping the earliest first_entry_date per key; one commit.

    Only hash buckets receiving a group are rewritten. NULL key parts match
    each other, as in the batch fact's grouping.
    """
    buckets = [str(r[0]) for r in groups.select(_group_bucket()).distinct().collect()]
    snap = table.snapshot()
    stored = table.read(snap, buckets) if snap else groups.limit(0)
    merged = stored.unionByName(groups).groupBy(*WORK_ORDER_KEYS).agg(F.min("first_entry_date").alias("first_entry_date"))
    table.replace_parts(merged, _group_bucket(), buckets, label=label)


def incremental_work_order_fact_into(
    src: ErpSource, table: SnapshotTable, batch_days: int = 180
) -> int:
    """Consume time entries in ascending ``recorded_ts`` batches, upserting the work-order fact.

    Each batch is [mark, mark + batch_days) of recorded_ts; its commit is
    labelled with the batch's end, which is where a restart resumes. The last
    batch is labelled with the newest recorded_ts, and the next call reads
    that moment again, so no booking that arrives later is passed over.
    Returns the number of batches committed by this call.
    """
    entries = src.company("time_entries")
    lo_hi = entries.agg(F.min("recorded_ts").alias("lo"), F.max("recorded_ts").alias("hi")).first()
    if lo_hi.lo is None:
        return 0
    snap = table.snapshot()
    mark = dt.datetime.fromisoformat(snap.label) if snap and snap.label else lo_hi.lo
    step = dt.timedelta(days=batch_days)
    done = 0
    while mark <= lo_hi.hi:
        end = mark + step
        batch = entries.where((F.col("recorded_ts") >= F.lit(mark)) & (F.col("recorded_ts") < F.lit(end)))
        groups = fact_work_orders_df(src, sort=False, entries=batch)
        upsert_first_entries(table, groups, label=min(end, lo_hi.hi).isoformat())
        mark, done = end, done + 1
    return done


def incremental_work_order_fact(
    spark: SparkSession, source: str, target: str | None = None, batch_days: int = 180
) -> DataFrame:
    """Work-order fact maintained batch by batch as bookings arrive; returns the stored result."""
    table = SnapshotTable(spark, target or new_run_dir(spark, "incremental_work_order_fact"), partitioned=True)
    incremental_work_order_fact_into(ErpSource(spark, source), table, batch_days)
    return table.read()


# --- reference SQL (DuckDB) -------------------------------------------------

PUBLISH_QUALITY_MODEL_SQL = f"""WITH {_FACTS_SQL}
SELECT 'dim_segments' AS table_name, (SELECT count(*) FROM ({DIM_SEGMENTS_SQL})) AS rows
UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM ({DIM_CUSTOMERS_SQL}))
UNION ALL SELECT 'fact_invoice_lines', (SELECT count(*) FROM inv)
UNION ALL SELECT 'fact_work_orders', (SELECT count(*) FROM wof)
UNION ALL SELECT 'fact_nonconformities', (SELECT count(*) FROM nc)
UNION ALL SELECT 'dim_calendar', (SELECT count(*) FROM ({DIM_CALENDAR_SQL}))"""
