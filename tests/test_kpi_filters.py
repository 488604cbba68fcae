"""Measures under the segment and period filters, against the unfiltered measures and plain SQL."""

import datetime as dt

import pytest

from oracle import _norm, assert_same_rows, data_dir, duck_rows
from qualimetry.plans import kpis
from qualimetry.plans.facts import NC_FACT_SQL
from qualimetry.plans.model_store import publish_model

YEAR = (dt.date(2023, 1, 1), dt.date(2023, 12, 31))
SEGMENTS = ["usinagem ", "CALDEIRARIA PESADA"]


def _rows(df, keep=lambda row: True):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect() if keep(r)), key=str)


def test_segments_leave_each_group_as_it_is(spark):
    folder = data_dir("sf0.01")
    wanted = lambda r: r.segment in ("USINAGEM", "CALDEIRARIA PESADA")
    got = _rows(kpis.kpi_by_segment(spark, folder, segments=SEGMENTS))
    assert got and got == _rows(kpis.kpi_by_segment(spark, folder), wanted)
    assert _rows(kpis.kpi_by_segment_month(spark, folder, segments=SEGMENTS)) == _rows(kpis.kpi_by_segment_month(spark, folder), wanted)


def test_period_leaves_each_month_as_it_is(spark):
    folder = data_dir("sf0.01")
    within = lambda r: r.month_start is not None and r.month_start.year == 2023
    assert _rows(kpis.kpi_by_month(spark, folder, period=YEAR)) == _rows(kpis.kpi_by_month(spark, folder), within)
    assert _rows(kpis.kpi_by_customer_month(spark, folder, period=YEAR)) == _rows(kpis.kpi_by_customer_month(spark, folder), within)
    assert _rows(kpis.opened_closed_series(spark, folder, period=YEAR)) == _rows(kpis.opened_closed_series(spark, folder), within)


def test_closed_ncs_count_on_their_closing_date(spark):
    folder = data_dir("sf0.01")
    sql = f"""SELECT count(*), count(*) FILTER (WHERE opened_date < DATE '2023-01-01') FROM ({NC_FACT_SQL})
WHERE closed_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND upper(rtrim(segment)) = 'USINAGEM'"""
    (closed, opened_before), = duck_rows(sql, folder)[1]
    assert opened_before > 0
    assert kpis.kpi_summary(spark, folder, ["USINAGEM"], YEAR).first().closed_count == closed
    assert kpis.kpi_by_segment(spark, folder, ["USINAGEM"], YEAR).first().closed_count == closed


def test_daily_series(spark):
    folder = data_dir("sf0.01")
    sql = f"""WITH nc AS ({NC_FACT_SQL}), d AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS month_start)
SELECT month_start, nullif((SELECT count(*) FROM nc WHERE opened_date = month_start), 0) AS opened_count,
  nullif((SELECT count(*) FROM nc WHERE closed_date = month_start), 0) AS closed_count FROM d"""
    assert_same_rows(kpis.opened_closed_series(spark, folder, "day", period=YEAR), sql, folder)


@pytest.mark.parametrize("period", [None, YEAR])
def test_published_model_gives_the_same_measures(spark, tmp_path, period):
    folder, target = data_dir("sf0.001"), str(tmp_path / "model")
    publish_model(spark, folder, target)
    assert _rows(kpis.kpi_by_segment(spark, target, period=period)) == _rows(kpis.kpi_by_segment(spark, folder, period=period))
    if period:
        read = {f.split("part_key=")[1].split("/")[0] for f in kpis.model_for(spark, target).invoices_issued(*period).inputFiles()}
        assert read and all(month.startswith("2023-") for month in read)
