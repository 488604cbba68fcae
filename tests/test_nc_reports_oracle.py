import pytest

from oracle import assert_same_rows, data_dir
from qualimetry.plans import nc_reports as r

NAMES = [
    "quarantine_nc_numeric_text", "high_risk_open_ncs", "nc_aging_buckets", "nc_resolution_stats_by_segment",
    "nc_closure_curve", "nc_verification_lag_by_family", "nc_risk_matrix", "phase_month_nc_counts",
    "repeat_nc_work_orders", "nc_recurrence_chains", "top_customers_by_nc_cost", "top_families_per_segment",
    "nc_cost_pareto_by_family", "rolling_rework_share_3m",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, scale, name):
    sql = getattr(r, name.upper() + "_SQL")
    assert_same_rows(getattr(r, name)(spark, data_dir(scale)), sql, data_dir(scale))
