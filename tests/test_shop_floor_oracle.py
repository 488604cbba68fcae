import pytest

from oracle import assert_same_rows, data_dir
from qualimetry.plans import shop_floor as m

NAMES = [
    "daily_shop_floor_load", "late_time_entries", "operator_daily_minutes", "workstation_minutes_by_month",
    "orphan_time_entries", "step_skew_profile", "time_entry_sessions", "daily_minutes_anomalies",
    "work_order_activity", "work_order_rework_hours",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, scale, name):
    assert_same_rows(getattr(m, name)(spark, data_dir(scale)), getattr(m, name.upper() + "_SQL"), data_dir(scale))


def test_dedupe_writes_one_row_per_entry(spark, tmp_path):
    out = m.dedupe_time_entries(spark, data_dir("odd"), target=str(tmp_path / "clean"))
    assert_same_rows(out, m.DEDUPE_TIME_ENTRIES_SQL, data_dir("odd"))
    assert out.select("entry_id").distinct().count() == out.count()
