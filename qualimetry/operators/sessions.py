"""Gap-based sessions that stay parallel on hot keys.

A session of a key starts at its first event and at every event more than
``gap`` after the previous one. Ordering a key's whole history in one window
partition would put a hot key (a catch-all step with a large share of all
rows) into one task. Here events are ordered only within (key, day); a small
per-(key, day) summary carries the previous day's last event time and last
session start across day boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_sessions(df: DataFrame, keys: list[str], ts: str, tiebreak: str, gap_seconds: int) -> DataFrame:
    """Add ``session_start``, the timestamp of the first event of the row's session."""
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    rows = df.withColumn("__day", F.to_date(ts))
    in_day = Window.partitionBy(*keys, "__day").orderBy(ts, tiebreak)
    upto = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = Window.partitionBy(*keys).orderBy("__day")
    before = days.rowsBetween(Window.unboundedPreceding, -1)

    day_last = rows.groupBy(*keys, "__day").agg(F.max(ts).alias("__day_max"))
    day_prev = day_last.select(*keys, "__day", F.lag("__day_max").over(days).alias("__prev_day_max"))

    flagged = (
        rows.withColumn("__prev_in_day", F.lag(ts).over(in_day))
        .join(day_prev, [*keys, "__day"])
        .withColumn("__prev", F.coalesce("__prev_in_day", "__prev_day_max"))
        .withColumn("__is_start", F.col("__prev").isNull() | (F.col(ts) > F.col("__prev") + gap))
        .withColumn("__start_in_day", F.max(F.when(F.col("__is_start"), F.col(ts))).over(upto))
    )
    day_starts = flagged.groupBy(*keys, "__day").agg(F.max(F.when(F.col("__is_start"), F.col(ts))).alias("__last_start"))
    carried = day_starts.select(
        *keys, "__day", F.last("__last_start", ignorenulls=True).over(before).alias("__carried_start")
    )
    return (
        flagged.join(carried, [*keys, "__day"])
        .withColumn("session_start", F.coalesce("__start_in_day", "__carried_start"))
        .drop("__day", "__prev_in_day", "__prev_day_max", "__prev", "__is_start", "__start_in_day", "__carried_start")
    )


def sessions(df: DataFrame, keys: list[str], ts: str, tiebreak: str, gap_seconds: int, value: str) -> DataFrame:
    """One row per session: keys, session_start, session_end, entries, sum of ``value`` (NULL if none)."""
    return merge_sessions(day_sessions(df, keys, ts, tiebreak, gap_seconds, value), keys, gap_seconds)


def day_sessions(df: DataFrame, keys: list[str], ts: str, tiebreak: str, gap_seconds: int, value: str) -> DataFrame:
    """Sessions cut at midnight, made in one pass over the events; ``merge_sessions`` joins these few rows across days."""
    rows = df.dropna(subset=[*keys, ts]).withColumn("__day", F.to_date(ts))
    in_day = Window.partitionBy(*keys, "__day").orderBy(ts, tiebreak)
    prev = F.lag(ts).over(in_day)
    begins = prev.isNull() | (F.col(ts) > prev + F.make_dt_interval(secs=F.lit(gap_seconds)))
    upto = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("__begins", F.when(begins, F.col(ts)))
        .withColumn("session_start", F.max("__begins").over(upto))
        .groupBy(*keys, "__day", "session_start")
        .agg(F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("entries"), F.sum(value).alias("minutes"))
        .drop("__day")
    )


def merge_sessions(found: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Sessions as ``sessions`` returns them, with those of a key that lie within the gap of each other made one."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    ended = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = ended.isNull() | (F.col("session_start") > ended + F.make_dt_interval(secs=F.lit(gap_seconds)))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        found.withColumn("__begins", F.when(begins, F.col("session_start")))
        .withColumn("__start", F.max("__begins").over(upto))
        .groupBy(*keys, F.col("__start").alias("session_start"))
        .agg(F.max("session_end").alias("session_end"), F.sum("entries").alias("entries"), F.sum("minutes").alias("minutes"))
    )
