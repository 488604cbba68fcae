"""Hand-worked cases of the model's rules, on small rows built here (odd ones included)."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from qualimetry.functions.measures import combine_partials, cost_to_revenue, finish_measures, nc_partials, closed_partials, revenue_partials
from qualimetry.functions.text import is_production_order, norm_key, not_excluded_segment, parse_cost, parse_int_text
from qualimetry.operators.nonconformities import derive_nc_columns
from qualimetry.plans.shop_floor import step_activity

NC_SCHEMA = (
    "nc_id bigint, opened_ts timestamp_ntz, concluded_ts timestamp_ntz, verified_ts timestamp_ntz, "
    "score1_text string, score2_text string, score3_text string, cost_text string"
)


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def derived(spark, rows):
    df = spark.createDataFrame(
        [(i, ts(o), ts(c), ts(v), s1, s2, s3, cost) for i, (o, c, v, s1, s2, s3, cost) in enumerate(rows)], NC_SCHEMA
    )
    return {r.nc_id: r for r in derive_nc_columns(df).collect()}


def test_closing_date_and_concluded(spark):
    r = derived(spark, [
        ("2024-01-01 08:00", "2024-01-05 10:00", "2024-01-09 10:00", "1", "1", "1", "0,00"),  # verified later
        ("2024-01-01 08:00", "2024-01-05 10:00", "2024-01-03 10:00", "1", "1", "1", "0,00"),  # verified earlier
        ("2024-01-01 08:00", "2024-01-05 10:00", None, "1", "1", "1", "0,00"),
        ("2024-01-01 08:00", None, "2024-01-03 10:00", "1", "1", "1", "0,00"),  # verified, never concluded
    ])
    assert [r[i].closed_date for i in range(4)] == [dt.date(2024, 1, 9), dt.date(2024, 1, 5), dt.date(2024, 1, 5), None]
    assert [r[i].concluded for i in range(4)] == [1, 1, 1, 0]
    assert r[3].resolution_days is None


def test_resolution_days_round_at_noon(spark):
    r = derived(spark, [
        ("2024-03-01 08:00", "2024-03-01 13:00", None, "1", "1", "1", None),  # 08:00 -> 13:00 same day is 1
        ("2024-03-01 13:00", "2024-03-02 08:00", None, "1", "1", "1", None),  # 13:00 -> 08:00 next day is 0
        ("2024-03-10 00:00", "2024-03-05 00:00", None, "1", "1", "1", None),  # concluded before opening
    ])
    assert [r[i].resolution_days for i in range(3)] == [1, 0, -5]


def test_methodology_and_risk_band_edges(spark):
    r = derived(spark, [
        ("2023-05-31 23:59", None, None, "10", "10", "1", None),   # PFMEA 100 -> Baixo
        ("2023-06-01 00:00", None, None, "10", "10", "1", None),   # GUT 100 -> Moderado
        (None, None, None, "5", "5", "5", None),                   # unknown date -> GUT, 125 -> Alto
        ("2024-01-01 00:00", None, None, "5", "5", "6", None),     # GUT 150 -> above top band
        ("2024-01-01 00:00", None, None, "", " 4", "3", None),     # empty counts 0 in the product
        ("2024-01-01 00:00", None, None, "2.5", "4", "3", None),   # malformed -> NULL score and band
        ("2022-01-01 00:00", None, None, "0", "-2", "3", None),    # zero and negative are low
    ])
    assert [r[i].methodology for i in range(3)] == ["PFMEA", "GUT", "GUT"]
    assert [r[i].risk_band for i in range(7)] == ["Baixo", "Moderado", "Alto", None, "Baixo", None, "Baixo"]
    assert (r[4].score1, r[4].score2, r[4].risk_score) == (None, 4, 0)
    assert (r[5].score1, r[5].risk_score) == (None, None)
    assert r[6].risk_score == 0


@pytest.mark.parametrize("text,value", [
    ("1.234,56", Decimal("1234.56")),
    ("12.50", Decimal("1250")),        # every dot is a thousands separator
    ("12,5", Decimal("12.5")),
    ("-1.234,56", Decimal("-1234.56")),
    ("  7,00 ", Decimal("7")),
    ("", Decimal("0")),
    ("   ", Decimal("0")),
    ("R$ 10,00", None),
    ("N/A", None),
    (None, None),
])
def test_cost_text(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_cost("t").alias("c")).first().c
    assert got == value


@pytest.mark.parametrize("text,value", [("007", 7), (" 12 ", 12), ("", 0), ("+5", 5), ("-3", -3), ("12/R1", None), ("99999999999", None)])
def test_work_order_number(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(parse_int_text("t").alias("n")).first().n == value


def test_text_rules(spark):
    df = spark.createDataFrame(
        [("Material de Cliente  ", "e12"), ("USINAGEM ", "E7"), (" usinagem", "0012 "), (None, None)], "seg string, wo string"
    )
    rows = df.select(
        norm_key("seg").alias("k"), not_excluded_segment("seg", "MATERIAL DE CLIENTE").alias("ok"),
        is_production_order("wo", "e").alias("prod"),
    ).collect()
    assert [r.k for r in rows] == ["MATERIAL DE CLIENTE", "USINAGEM", " USINAGEM", None]
    assert [r.ok for r in rows] == [False, True, True, None]
    assert [r.prod for r in rows] == [False, False, True, False]


def test_ratio_branches(spark):
    df = spark.createDataFrame(
        [(None, Decimal("10")), (Decimal("5"), Decimal("0")), (Decimal("-5"), None), (Decimal("0"), Decimal("0")), (Decimal("5"), Decimal("10"))],
        "c decimal(28,4), r decimal(29,2)",
    )
    got = [x[0] for x in df.select(cost_to_revenue(F.col("c"), F.col("r"))).collect()]
    assert got[0] == 0.0 and got[1] == math.inf and got[2] == -math.inf and math.isnan(got[3]) and got[4] == 0.5


def test_measures_on_empty_selection(spark):
    nc = spark.createDataFrame([], "cost decimal(18,4), methodology string, concluded int, score1 int, score2 int, score3 int")
    inv = spark.createDataFrame([], "line_value decimal(19,2)")
    parts = [nc.agg(*nc_partials()), nc.agg(*closed_partials()), inv.agg(*revenue_partials())]
    row = finish_measures(combine_partials(parts, []), []).first()
    assert row.nc_count is None and row.total_cost is None and row.total_revenue is None
    assert row.rework_count is None and row.closed_count is None
    assert (row.nc_count_card, row.open_count, row.rework_share, row.avg_severity, row.rework_cost_to_revenue) == (0, 0, 0.0, 0.0, 0.0)


def test_rework_counts_negative_not_zero(spark):
    nc = spark.createDataFrame(
        [(Decimal("0"), "GUT", 1, 2, 3, 4), (Decimal("-3"), "GUT", 1, None, 5, 1), (None, "PFMEA", 0, 9, 9, 9), (Decimal("8"), "GUT", 0, 1, 1, 1)],
        "cost decimal(18,4), methodology string, concluded int, score1 int, score2 int, score3 int",
    )
    inv = spark.createDataFrame([], "line_value decimal(19,2)")
    parts = [nc.agg(*nc_partials()), nc.agg(*closed_partials()), inv.agg(*revenue_partials())]
    row = finish_measures(combine_partials(parts, []), []).first()
    assert row.rework_count == 2 and row.rework_share == 0.5
    assert row.avg_severity == 2.0 and row.avg_urgency == 4.0 and row.open_count == 2
    assert row.rework_cost_to_revenue == math.inf


def test_a_step_has_a_row_per_day_and_operator_not_per_pair(spark):
    rows = [(10 * d + o, 5, o, ts(f"2024-01-0{d} 08:00"), 10) for d in range(1, 7) for o in range(8)]
    bookings = spark.createDataFrame(rows, "entry_id bigint, step_id bigint, operator_id bigint, entry_ts timestamp_ntz, minutes int")
    assert step_activity(bookings).count() == 1 + 6 + 8
