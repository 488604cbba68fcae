import math

import pytest

from oracle import assert_same_rows, data_dir, duck_rows
from qualimetry.plans import approximate as ap
from qualimetry.plans import validation


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validation_matches_sql(spark, scale):
    assert_same_rows(validation.validate_erp_sources(spark, data_dir(scale)), validation.VALIDATE_ERP_SOURCES_SQL, data_dir(scale))


def _by_key(rows, nkeys):
    return {tuple(r[:nkeys]): r[nkeys:] for r in rows}


def _within(est, exact, rel, exact_upto):
    if exact <= exact_upto:
        return est == exact
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_operators_within_error(spark, scale):
    got = _by_key([tuple(r) for r in ap.approx_distinct_operators_by_workstation_month(spark, data_dir(scale)).collect()], 2)
    _, rows = duck_rows(ap.EXACT_DISTINCT_OPERATORS_BY_WORKSTATION_MONTH_SQL, data_dir(scale))
    want = _by_key(rows, 2)
    assert got.keys() == want.keys()
    for k, (ops, bookings) in want.items():
        assert got[k][1] == bookings
        assert _within(got[k][0], ops, 0.05, 20), (k, got[k], ops)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_active_steps_within_error(spark, scale):
    got = _by_key([tuple(r) for r in ap.approx_daily_active_steps(spark, data_dir(scale)).collect()], 1)
    _, rows = duck_rows(ap.EXACT_DAILY_ACTIVE_STEPS_SQL, data_dir(scale))
    want = _by_key(rows, 1)
    assert got.keys() == want.keys()
    for k, (steps, wos, bookings) in want.items():
        assert got[k][2] == bookings
        assert _within(got[k][0], steps, 0.03, 20) and _within(got[k][1], wos, 0.03, 20)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_steps_exact(spark, scale):
    assert_same_rows(ap.approx_heavy_steps(spark, data_dir(scale)), ap.EXACT_HEAVY_STEPS_SQL, data_dir(scale))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_minutes_quantiles_exact(spark, scale):
    assert_same_rows(
        ap.approx_booking_minutes_quantiles(spark, data_dir(scale)), ap.EXACT_BOOKING_MINUTES_QUANTILES_SQL, data_dir(scale)
    )


def test_resolution_percentiles_ranks(spark):
    from qualimetry.plans.facts import fact_nonconformities

    folder = data_dir("sf0.01")
    got = ap.approx_resolution_days_percentiles(spark, folder).collect()
    nc = [r for r in fact_nonconformities(spark, folder).collect() if r.concluded == 1]
    groups = {}
    seen = set()
    for r in nc:
        if r.nc_id in seen or r.resolution_days is None:
            continue
        seen.add(r.nc_id)
        groups.setdefault((r.segment, r.methodology), []).append(r.resolution_days)
    assert {(r.segment, r.methodology) for r in got} == set(groups)
    for r in got:
        vals = sorted(groups[(r.segment, r.methodology)])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v == vals[max(math.ceil(q * len(vals)), 1) - 1]
