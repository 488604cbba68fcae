import pytest

from oracle import assert_same_rows, data_dir
from qualimetry.plans import facts

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_nc_fact_matches_sql(spark, scale):
    assert_same_rows(facts.fact_nonconformities(spark, data_dir(scale)), facts.NC_FACT_SQL, data_dir(scale))


@pytest.mark.parametrize("scale", SCALES)
def test_work_order_fact_matches_sql(spark, scale):
    assert_same_rows(facts.fact_work_orders(spark, data_dir(scale)), facts.WORK_ORDER_FACT_SQL, data_dir(scale))


@pytest.mark.parametrize("scale", SCALES)
def test_invoice_fact_matches_sql(spark, scale):
    assert_same_rows(facts.fact_invoice_lines(spark, data_dir(scale)), facts.INVOICE_FACT_SQL, data_dir(scale))
