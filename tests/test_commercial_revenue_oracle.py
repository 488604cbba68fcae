import pytest

from oracle import assert_same_rows, data_dir
from qualimetry.plans import commercial, revenue

CASES = [
    (commercial, n) for n in (
        "quote_line_billing_progress", "overbilled_quote_lines_by_segment", "quote_win_rate_by_segment",
        "quote_version_conflicts", "quote_customer_name_mismatch", "customer_name_conflicts",
        "work_order_number_collisions", "work_order_nc_rate_by_segment",
    )
] + [
    (revenue, n) for n in (
        "revenue_by_cfop_month", "returned_invoice_share_by_month", "invoices_without_billing_order",
        "customer_revenue_rank_by_year", "revenue_running_total_by_month", "segment_revenue_yoy",
        "item_revenue_concentration", "rework_cost_to_revenue_by_segment_year", "customer_quality_scorecard",
        "work_order_first_entry_to_invoice", "duplicated_invoice_line_audit", "segment_quality_cost_trend",
        "customer_cost_of_quality_trend",
    )
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, scale, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(getattr(module, name)(spark, data_dir(scale)), sql, data_dir(scale))
