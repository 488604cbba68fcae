"""As-of join: what happened last before a moment, and how much before and after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_number(ts: str) -> Column:
    """Hours from 1970 to the hour a wall-clock timestamp lies in."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) * 24 + F.hour(ts)


def _summary(last: Column) -> list[Column]:
    """Events, their amounts (and how many amounts are set) and the latest event of a group."""
    return [F.sum("__n").alias("__n"), F.sum("__amount").alias("__amount"), F.sum("__set").alias("__set"), F.max(last).alias("__last")]


def before_and_after(
    moments: DataFrame, events: DataFrame, links: DataFrame, key: str, via: str, at: str, ts: str, event_id: str, amount: str
) -> DataFrame:
    """Each distinct (``key``, ``at``) of ``moments`` with its events up to and after that time.

    Events belong to a ``via`` value, which ``links`` (one row per ``via``)
    maps to a ``key``. An event at the very time counts as before. Adds
    ``events_before``, ``amount_before``, ``events_after``, ``amount_after``
    (amounts are null where none is set) and ``last``, the latest event before
    as a struct of all columns of ``events`` and ``links`` but the key; the
    highest ``event_id`` wins among events of one time.

    A single ``via`` may hold a large share of all events. They are summed up
    per hour first, so that the running totals of a key see one row per hour;
    only events of hours in which a moment falls are ordered one by one, and
    each such hour on its own.
    """
    points = moments.select(key, F.col(at).alias("__at")).where(F.col(key).isNotNull() & F.col(at).isNotNull()).distinct().withColumn("__hour", hour_number("__at"))
    asked = points.select(key, "__hour").distinct()
    carried = [c for c in dict.fromkeys((*events.columns, *links.columns)) if c not in (key, ts, event_id)]
    last = F.struct(ts, event_id, *carried)
    counted = events.withColumn("__hour", hour_number(ts))
    one = [F.lit(1).cast("bigint").alias("__n"), F.col(amount).cast("bigint").alias("__amount"), F.col(amount).isNotNull().cast("bigint").alias("__set")]

    # Hours of a key: totals and latest event. Events are reduced per via and hour before they meet the links.
    own = F.struct(ts, event_id, *[c for c in events.columns if c not in (ts, event_id)])
    by_via = counted.select(via, "__hour", *one, own.alias("__own")).groupBy(via, "__hour").agg(*_summary(F.col("__own")))
    flat = [F.col(f"__last.{c}").alias(c) for c in events.columns if c != via]
    hours = by_via.select(via, "__hour", "__n", "__amount", "__set", *flat).join(links, via)
    hours = hours.select(key, "__hour", "__n", "__amount", "__set", last.alias("__last")).withColumn("__asked", F.lit(False))
    nothing = [F.lit(None).cast(hours.schema[c].dataType).alias(c) for c in ("__n", "__amount", "__set", "__last")]
    timeline = hours.unionByName(asked.select(key, "__hour", *nothing, F.lit(True).alias("__asked")))
    timeline = timeline.groupBy(key, "__hour").agg(*_summary(F.col("__last")), F.max("__asked").alias("__asked"))
    whole = Window.partitionBy(key)
    earlier = whole.orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.sum(c).over(w).alias(c + name) for c in ("__n", "__amount", "__set") for w, name in ((earlier, "_earlier"), (whole, "_all"))]
    known = timeline.select(key, "__hour", "__asked", *sums, F.max("__last").over(earlier).alias("__last_earlier")).where("__asked")

    # The hour of a moment: its events in order of time, the moments among them.
    near = counted.join(asked.join(links, key), [via, "__hour"])
    near = near.select(key, "__hour", F.col(ts).alias("__time"), F.lit(False).alias("__moment"), *one, last.alias("__last"))
    rows = near.unionByName(points.select(key, "__hour", F.col("__at").alias("__time"), F.lit(True).alias("__moment"), *nothing))
    so_far = Window.partitionBy(key, "__hour").orderBy("__time", "__moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.select(
        key, "__hour", "__time", "__moment", *[F.sum(c).over(so_far).alias(c) for c in ("__n", "__amount", "__set")], F.max("__last").over(so_far).alias("__last")
    ).where("__moment")

    found = inside.join(known, [key, "__hour"])
    before = {c: F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_earlier", F.lit(0)) for c in ("__n", "__amount", "__set")}
    after = {c: F.coalesce(f"{c}_all", F.lit(0)) - before[c] for c in before}
    return found.select(
        key,
        F.col("__time").alias(at),
        before["__n"].alias("events_before"),
        F.when(before["__set"] > 0, before["__amount"]).alias("amount_before"),
        after["__n"].alias("events_after"),
        F.when(after["__set"] > 0, after["__amount"]).alias("amount_after"),
        F.coalesce("__last", "__last_earlier").alias("last"),
    )
