"""Streams over small invented deliveries: copies, very late bookings and restarts."""

import datetime as dt

import pytest

from qualimetry.session import ROCKSDB
from qualimetry.sources.erp import ERP_SCHEMAS
from qualimetry.streaming import bookings


def _booking(entry_id, hour, recorded_day, minutes=10):
    return (entry_id, 1, 5, 7, dt.datetime(2024, 1, 10, hour), minutes, dt.datetime(2024, recorded_day[0], recorded_day[1]), None)


#: Bookings 1 and 2 first; then a copy of 1 with booking 3, recorded weeks before them; then copies of 2 and 3 with booking 4.
DELIVERIES = [
    [_booking(1, 8, (3, 1)), _booking(2, 12, (3, 1))],
    [_booking(1, 8, (3, 1)), _booking(3, 10, (1, 11))],
    [_booking(2, 12, (3, 1)), _booking(3, 10, (1, 11)), _booking(4, 20, (3, 2), None)],
]


def _deliver(spark, folder, rows):
    spark.createDataFrame(rows, ERP_SCHEMAS["time_entries"]).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(params=[False, True], ids=["memory", "disk"])
def state_store(spark, request):
    name = "spark.sql.streaming.stateStore.providerClass"
    if request.param:
        spark.conf.set(name, ROCKSDB)
    yield
    spark.conf.unset(name)


def test_late_bookings_are_kept_and_copies_dropped(spark, tmp_path, state_store):
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    for rows in DELIVERIES:  # each run restarts the stream
        _deliver(spark, inp, rows)
        clean = bookings.stream_dedupe(spark, inp, out)
    assert sorted(r.entry_id for r in clean.collect()) == [1, 2, 3, 4]


def test_a_late_booking_joins_two_sessions(spark, tmp_path):
    inp, out, seen = str(tmp_path / "in"), str(tmp_path / "out"), []
    for rows in DELIVERIES:
        _deliver(spark, inp, rows)
        found = bookings.stream_operator_sessions(spark, inp, out).collect()
        seen.append(sorted((r.session_start.hour, r.session_end.hour, r.entries, r.minutes) for r in found))
    assert seen == [[(8, 8, 1, 10), (12, 12, 1, 10)], [(8, 12, 3, 30)], [(8, 12, 3, 30), (20, 20, 1, None)]]


def test_overtime_alert_once_over_restarts(spark, tmp_path):
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    for rows in DELIVERIES:
        _deliver(spark, inp, rows)
        alerts = bookings.stream_operator_overtime_alerts(spark, inp, out, limit_minutes=25)
    assert [(r.operator_id, r.entry_id, r.minutes_at_alert) for r in alerts.collect()] == [(7, 3, 30)]


def test_first_booking_raises_the_only_alert_of_its_order(spark, tmp_path):
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    steps = spark.createDataFrame([(5, 1, 50, 10, "saw"), (5, 2, 60, 10, "saw")], ERP_SCHEMAS["process_steps"])
    orders = spark.createDataFrame([(50, 1, "000123", None, None, None, None)], ERP_SCHEMAS["work_orders"])
    for rows in DELIVERIES:
        _deliver(spark, inp, rows)
        alerts = bookings.stream_first_booking_alerts(spark, inp, out, steps, orders)
    assert [(r.work_order_id, r.work_order_no, r.entry_id, r.entry_ts.hour) for r in alerts.collect()] == [(50, "000123", 1, 8)]


def _steps_and_orders(spark):
    steps = spark.createDataFrame([(5, 1, 50, 10, "saw")], ERP_SCHEMAS["process_steps"])
    return steps, spark.createDataFrame([(50, 1, "000123", None, None, None, None)], ERP_SCHEMAS["work_orders"])


def _keeps_no_state(out):
    return not (out / "_checkpoint" / "state").exists()


def test_sessions_keep_no_growing_state(spark, tmp_path):
    _deliver(spark, str(tmp_path / "in"), DELIVERIES[0])
    assert bookings.stream_operator_sessions(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 2
    assert _keeps_no_state(tmp_path / "out")


def test_hourly_windows_keep_no_growing_state(spark, tmp_path):
    for rows in DELIVERIES[:2]:
        _deliver(spark, str(tmp_path / "in"), rows)
    found = bookings.stream_workstation_hours(spark, str(tmp_path / "in"), str(tmp_path / "out"), _steps_and_orders(spark)[0])
    assert sorted((r.window_start.hour, r.bookings, r.operators) for r in found.collect()) == [(8, 1, 1), (10, 1, 1), (12, 1, 1)]
    assert _keeps_no_state(tmp_path / "out")


def test_enrichment_keeps_no_growing_state(spark, tmp_path):
    for rows in DELIVERIES[:2]:
        _deliver(spark, str(tmp_path / "in"), rows)
    found = bookings.stream_enrich(spark, str(tmp_path / "in"), str(tmp_path / "out"), *_steps_and_orders(spark))
    assert sorted(r.entry_id for r in found.collect()) == [1, 2, 3]
    assert _keeps_no_state(tmp_path / "out")


def test_daily_totals_keep_no_growing_state(spark, tmp_path):
    for rows in DELIVERIES[:2]:
        _deliver(spark, str(tmp_path / "in"), rows)
    found = bookings.stream_daily_bookings(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [(r.bookings, r.minutes, r.late_rows) for r in found.collect()] == [(1, 10, 2)]
    assert _keeps_no_state(tmp_path / "out")


def test_clean_table_has_no_file_for_each_recording_day(spark, tmp_path):
    _deliver(spark, str(tmp_path / "in"), [_booking(i, 8, (1 + i // 28, 1 + i % 28)) for i in range(84)])
    clean = bookings.stream_dedupe(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert clean.count() == 84 and len(clean.inputFiles()) < 84
