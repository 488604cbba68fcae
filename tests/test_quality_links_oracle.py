"""Reports that tie NCs to production, orders and revenue, against SQL and against the facts."""

import importlib

import pytest

from oracle import assert_same_rows, data_dir, duck_rows
from qualimetry.plans import facts, nc_production, reconciliation

JOBS = {
    "nc_production_trace": "nc_production", "nc_rate_control_chart": "nc_production", "order_line_cost_of_quality": "quality_cost",
    "workstation_defect_association": "nc_production", "invoiced_with_open_ncs": "invoice_quality", "returned_invoice_nc_trace": "invoice_quality",
    "phase_cost_of_quality": "quality_cost", "fact_source_reconciliation": "reconciliation",
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, scale, name):
    module = importlib.import_module(f"qualimetry.plans.{JOBS[name]}")
    assert_same_rows(getattr(module, name)(spark, data_dir(scale)), getattr(module, name.upper() + "_SQL"), data_dir(scale))


def test_reconciled_rows_add_up_and_reach_the_facts(spark):
    folder = data_dir("sf0.01")
    rows = {(r.fact, r.outcome): r.rows for r in reconciliation.fact_source_reconciliation(spark, folder).collect()}
    assert len(rows) == 17
    for table in reconciliation.OUTCOMES:
        assert sum(n for (fact, _), n in rows.items() if fact == table) == duck_rows(f"SELECT count(*) FROM {table} WHERE company_id = 1", folder)[1][0][0]
    kept = duck_rows(f"SELECT count(DISTINCT nc_id) FROM ({facts.NC_FACT_SQL})", folder)[1][0][0]
    assert rows["nonconformities", "kept"] == kept


def test_control_limits_follow_the_active_orders(spark, tmp_path):
    """Invented for the test: one segment with 4 orders in January and 1 in February, and 5 NCs, 4 of them in February."""
    import datetime as dt

    from qualimetry.sources.erp import ERP_SCHEMAS

    day = lambda m: dt.datetime(2024, m, 10, 8)
    tables = {
        "quote_lines": [(f"g{i}", 1, 1, 1, "Usinagem ", "7", None, None) for i in range(4)],
        "work_orders": [(i, 1, str(i), "t", f"g{i}", "7", day(1)) for i in range(4)],
        "process_steps": [(i, 1, i, 10, "w") for i in range(4)],
        "time_entries": [(i, 1, i % 4, 1, day(1), 5, day(1), None) for i in range(8)] + [(9, 1, 0, 1, day(2), 5, day(2), None)] * 2,
        "nonconformities": [(i, 1, 0, "0", "f", "p", day(1 if i == 0 else 2), None, None, None, None, None, None, None) for i in range(5)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, ERP_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    jan, feb = sorted(nc_production.nc_rate_control_chart(spark, str(tmp_path)).collect(), key=lambda r: r.month_start)
    assert (jan.segment, jan.orders, jan.ncs, jan.rate, jan.center, jan.lower, jan.upper, jan.signal) == ("USINAGEM", 4, 1, 0.25, 1.0, 0.0, 2.5, "none")
    assert (feb.orders, feb.ncs, feb.rate, feb.upper, feb.signal) == (1, 4, 4.0, 4.0, "none")
    six = nc_production.nc_rate_control_chart(spark, str(tmp_path), sigmas=2).collect()
    assert {r.month_start.month: r.signal for r in six} == {1: "none", 2: "above"}
