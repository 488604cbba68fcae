import pytest

from oracle import assert_same_rows, data_dir
from qualimetry.plans import facts, steps

NAMES = [
    "invoices_with_payment_terms", "production_work_orders", "quote_lines_without_customer_material",
    "won_current_quotes", "unreturned_invoices", "produced_item_invoice_lines", "invoice_billing_orders",
    "item_fallbacks", "eligible_invoice_lines_job", "work_order_commercial_context",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, scale, name):
    assert_same_rows(getattr(steps, name)(spark, data_dir(scale)), getattr(steps, name.upper() + "_SQL"), data_dir(scale))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_first_time_entry_is_the_unsorted_fact(spark, scale):
    assert_same_rows(steps.first_time_entry(spark, data_dir(scale)), steps.FIRST_TIME_ENTRY_SQL, data_dir(scale))


def test_work_order_fact_is_sorted_newest_first(spark):
    nums = [r.work_order_num for r in facts.fact_work_orders(spark, data_dir("odd")).collect()]
    known = [n for n in nums if n is not None]
    assert known == sorted(known, reverse=True)
    assert all(n is None for n in nums[len(known):])
