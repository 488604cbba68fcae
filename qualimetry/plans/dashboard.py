"""The whole quality dashboard in one result: totals, segments, customers, months and days of one choice of filters.

Each stored fact is read once. NCs are summed up per segment, customer and
day, invoices per work-order number and day; every grouping of the dashboard
is then added up from those sums instead of from the facts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.functions.measures import MEASURE_COLUMNS, finish_measures, is_rework
from qualimetry.functions.text import norm_key, parse_int_text
from qualimetry.operators.filters import filter_segments
from qualimetry.plans.kpis import _FACTS_SQL, _RATIO_SQL, DEFAULT_PERIOD, DEFAULT_SEGMENTS
from qualimetry.plans.model import QualityModel, model_for
from qualimetry.plans.model_store import publish_model
from qualimetry.plans.storage import new_run_dir

GROUP_COLUMNS = ("grouping", "segment", "customer_id", "period_start")


def _group(grouping: str, segment: Column | None = None, customer: Column | None = None, start: Column | None = None) -> Column:
    """One of the dashboard's groups; the columns that its grouping does not use are null."""
    parts = ((segment, "string"), (customer, "bigint"), (start, "date"))
    return F.struct(
        F.lit(grouping).alias("grouping"),
        *[(F.lit(None) if c is None else c).cast(kind).alias(name) for (c, kind), name in zip(parts, GROUP_COLUMNS[1:])],
    )


def _over_time(day: Column) -> list[Column]:
    return [_group("total"), _group("month", start=F.trunc(day, "month")), _group("day", start=day)]


def nc_sums(model: QualityModel, segments: Sequence[str], start, end) -> DataFrame:
    """Sums over the NCs opened in the period, and the number closed in it, in every group.

    An NC that was opened and closed in the period counts on both days.
    """
    inside = lambda c: F.col(c).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    nc = filter_segments(model.nc, segments).where(inside("opened_date") | inside("closed_date"))
    days = F.array(
        F.when(inside("opened_date"), F.struct(F.col("opened_date").alias("day"), F.lit(True).alias("opened"))),
        F.when(inside("closed_date"), F.struct(F.col("closed_date").alias("day"), F.lit(False).alias("opened"))),
    )
    seen = nc.select("*", norm_key("segment").alias("__segment"), F.explode(F.array_compact(days)).alias("on"))
    opened = F.col("on.opened")
    gut = opened & (F.col("methodology") == F.lit("GUT")) & (F.col("concluded") == F.lit(1))
    daily = seen.groupBy("__segment", "customer_id", F.col("on.day").alias("day")).agg(
        F.count_if(opened).alias("__n"),
        F.sum(F.when(opened, F.col("cost"))).alias("__cost"),
        F.count_if(opened & is_rework()).alias("__rework"),
        F.count_if(opened & (F.col("concluded") == F.lit(0))).alias("__open"),
        *[x for i in (1, 2, 3) for x in (F.sum(F.when(gut, F.col(f"score{i}"))).alias(f"__score{i}"), F.count(F.when(gut, F.col(f"score{i}"))).alias(f"__scored{i}"))],
        F.count_if(~opened).alias("__closed"),
    )
    groups = F.array(_group("segment", segment=F.col("__segment")), _group("customer", customer=F.col("customer_id")), *_over_time(F.col("day")))
    return daily.select(F.explode(groups).alias("g"), *[c for c in daily.columns if c.startswith("__") and c != "__segment"]).select("g.*", "*").drop("g")


def revenue_sums(model: QualityModel, segments: Sequence[str], start, end) -> DataFrame:
    """Revenue of the invoices issued in the period, in every group that its work-order number belongs to.

    A number held by several work orders of a segment or customer counts once
    there, and once in the totals.
    """
    orders = filter_segments(model.work_orders, segments).where("work_order_num IS NOT NULL")
    groups = F.array(_group("segment", segment=norm_key("segment")), _group("customer", customer=F.col("customer_id")), _group("total"))
    links = orders.select("work_order_num", F.explode(groups).alias("g")).distinct()
    issued = model.invoices_issued(start, end).groupBy(parse_int_text("work_order_no").alias("work_order_num"), F.col("issued_date").alias("day"))
    linked = issued.agg(F.sum("line_value").alias("__revenue")).join(links, "work_order_num")
    over_time = F.when(F.col("g.grouping") == "total", F.array(*_over_time(F.col("day")))).otherwise(F.array("g"))
    return linked.select(F.explode(over_time).alias("g"), "__revenue").select("g.*", "__revenue")


def dashboard_df(model: QualityModel, segments: Sequence[str], start, end) -> DataFrame:
    """The twelve measures in total and per segment, customer, month and day, under both filters.

    Months and days without anything have a row too; so has the total.
    """
    period = model.spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
    every = period.select(F.explode(F.array(*_over_time(F.col("day")))).alias("g")).distinct().select("g.*")
    rows = nc_sums(model, segments, start, end).unionByName(revenue_sums(model, segments, start, end), allowMissingColumns=True)
    rows = rows.unionByName(every, allowMissingColumns=True)
    sums = rows.groupBy(*GROUP_COLUMNS).agg(*[F.sum(c).alias(c) for c in rows.columns if c.startswith("__")])
    for name, i in (("__sev", 1), ("__urg", 2), ("__trend", 3)):
        sums = sums.withColumn(name, F.try_divide(F.col(f"__score{i}").cast("double"), F.col(f"__scored{i}").cast("double")))
    return finish_measures(sums, list(GROUP_COLUMNS)).select(*GROUP_COLUMNS, *MEASURE_COLUMNS)


def dashboard(
    spark: SparkSession, source: str, segments: Sequence[str] = DEFAULT_SEGMENTS, start: dt.date = DEFAULT_PERIOD[0], end: dt.date = DEFAULT_PERIOD[1]
) -> DataFrame:
    """The dashboard over a published model, or over a raw extract."""
    return dashboard_df(model_for(spark, source), segments, start, end)


def dashboard_from_stored_model(
    spark: SparkSession, source: str, segments: Sequence[str] = DEFAULT_SEGMENTS, start: dt.date = DEFAULT_PERIOD[0], end: dt.date = DEFAULT_PERIOD[1],
    target: str | None = None,
) -> DataFrame:
    """Publish the extract at ``source`` to ``target`` unless it is there already, then answer the dashboard from the stored facts alone."""
    target = target or new_run_dir(spark, "dashboard_from_stored_model")
    publish_model(spark, source, target)
    return dashboard(spark, target, segments, start, end)


# --- reference SQL (DuckDB) -------------------------------------------------
# Each grouping is a query of its own over the facts, with the default filters.


def _dashboard_sql() -> str:
    segments = ", ".join(f"'{s}'" for s in DEFAULT_SEGMENTS)
    inside = "BETWEEN DATE '{}' AND DATE '{}'".format(*DEFAULT_PERIOD)
    gut = "methodology = 'GUT' AND concluded = 1"
    none = {"segment": "CAST(NULL AS VARCHAR)", "customer_id": "CAST(NULL AS BIGINT)", "period_start": "CAST(NULL AS DATE)"}

    def keys(grouping, date):
        own = {"segment": {"segment": "seg"}, "customer": {"customer_id": "customer_id"}, "month": {"period_start": f"CAST(date_trunc('month', {date}) AS DATE)"}, "day": {"period_start": date}}
        return f"'{grouping}' AS grouping, " + ", ".join(f"{own.get(grouping, {}).get(k, v)} AS {k}" for k, v in none.items())

    parts = {"n": [], "c": [], "i": []}
    for g in ("total", "segment", "customer", "month", "day"):
        link = {"segment": "seg", "customer": "customer_id"}.get(g)
        parts["n"].append(
            f"SELECT {keys(g, 'opened_date')}, count(*) AS n, sum(cost) AS cost, count(*) FILTER (WHERE cost <> 0) AS rework, avg(score1) FILTER (WHERE {gut}) AS sev, "
            f"avg(score2) FILTER (WHERE {gut}) AS urg, avg(score3) FILTER (WHERE {gut}) AS trend, count(*) FILTER (WHERE concluded = 0) AS open FROM snc WHERE opened_date {inside} GROUP BY ALL"
        )
        parts["c"].append(f"SELECT {keys(g, 'closed_date')}, count(*) AS closed FROM snc WHERE closed_date {inside} GROUP BY ALL")
        pairs = f"SELECT DISTINCT work_order_num{', ' + link if link else ''} FROM swo"
        parts["i"].append(f"SELECT {keys(g, 'issued_date')}, sum(line_value) AS revenue FROM inv JOIN ({pairs}) p USING (work_order_num) WHERE issued_date {inside} GROUP BY ALL")
    days = "SELECT CAST(unnest(generate_series(DATE '{}', DATE '{}', INTERVAL 1 DAY)) AS DATE) AS d".format(*DEFAULT_PERIOD)
    spine = " UNION ".join(f"SELECT {keys(g, 'd')} FROM ({days})" for g in ("total", "month", "day"))
    cols = ", ".join(GROUP_COLUMNS)
    on = lambda t: " AND ".join(f"{t}.{c} IS NOT DISTINCT FROM k.{c}" for c in GROUP_COLUMNS)
    ctes = ",\n".join(f"{name} AS ({' UNION ALL '.join(queries)})" for name, queries in parts.items())
    return f"""WITH {_FACTS_SQL},
snc AS (SELECT *, upper(rtrim(segment)) AS seg FROM nc WHERE upper(rtrim(segment)) IN ({segments})),
swo AS (SELECT *, upper(rtrim(segment)) AS seg FROM wof WHERE upper(rtrim(segment)) IN ({segments})),
{ctes},
k AS (SELECT {cols} FROM n UNION SELECT {cols} FROM c UNION SELECT {cols} FROM i UNION ({spine}))
SELECT {', '.join('k.' + c for c in GROUP_COLUMNS)}, n.n AS nc_count, coalesce(n.n, 0) AS nc_count_card, CAST(cost AS DECIMAL(28,4)) AS total_cost,
  CAST(revenue AS DECIMAL(29,2)) AS total_revenue, nullif(rework, 0) AS rework_count, {_RATIO_SQL} AS rework_cost_to_revenue,
  coalesce(nullif(rework, 0) / n.n, 0.0) AS rework_share, coalesce(sev, 0.0) AS avg_severity, coalesce(urg, 0.0) AS avg_urgency,
  coalesce(trend, 0.0) AS avg_trend, coalesce(open, 0) AS open_count, closed AS closed_count
FROM k LEFT JOIN n ON {on('n')} LEFT JOIN c ON {on('c')} LEFT JOIN i ON {on('i')}"""


DASHBOARD_FROM_STORED_MODEL_SQL = _dashboard_sql()
