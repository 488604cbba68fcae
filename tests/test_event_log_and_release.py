"""The order event log, and the disguised copy of the model."""

import random
from collections import Counter, defaultdict

import pytest

from oracle import assert_same_rows, data_dir
from qualimetry.plans import disguise, event_log, kpis
from qualimetry.plans.model_store import MODEL_TABLES, model_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_event_log_matches_sql(spark, scale):
    assert_same_rows(event_log.order_event_log(spark, data_dir(scale)), event_log.ORDER_EVENT_LOG_SQL, data_dir(scale))


def test_ids_stay_different_and_leave_the_old_range(spark):
    ids = [0, 1, 2, 2**31 - 1, 2**31, 2**62 - 1, *random.Random(1).sample(range(2**62), 3000)]
    df = spark.createDataFrame([(i,) for i in ids], "i bigint")
    one, same, other = ([r[0] for r in df.select(disguise.disguised_id(df.i, secret)).collect()] for secret in ("a", "a", "b"))
    assert one == same and len(set(one)) == len(ids) and min(one) >= 2**62
    assert not set(one) & set(other)


def test_release_keeps_all_but_customers_and_money(spark, tmp_path):
    released = disguise.release_distorted_model(spark, data_dir("sf0.001"), "made up for the test", str(tmp_path))
    assert released.columns == model_table(spark, f"{tmp_path}/model", "fact_nonconformities").read().columns
    new_of, factors = defaultdict(set), set()
    hidden = ("customer_id", "customer_name", *disguise.MONEY_COLUMNS)
    for name in MODEL_TABLES:
        old, new = (model_table(spark, f"{tmp_path}/{copy}", name).read() for copy in ("model", "release"))
        rest = [c for c in old.columns if c not in hidden]
        assert Counter(map(tuple, old.select(rest).collect())) == Counter(map(tuple, new.select(rest).collect()))
        for money in set(old.columns) & set(disguise.MONEY_COLUMNS):
            a, b = (float(df.agg({money: "sum"}).first()[0]) for df in (old, new))
            factors.add(round(b / a, 3))
    assert len(factors) == 1 and 0.5 <= factors.pop() <= 0.95
    nc = [sorted(model_table(spark, f"{tmp_path}/{copy}", "fact_nonconformities").read().collect(), key=lambda r: (r.nc_id, str(r.opened_date))) for copy in ("model", "release")]
    for a, b in zip(*nc):
        new_of[a.customer_id].add(b.customer_id)
        new_of[a.customer_name].add(b.customer_name)
    assert new_of.pop(None, {None}) == {None} and not set(new_of) & {x for v in new_of.values() for x in v}
    ratio = [kpis.kpi_summary(spark, f"{tmp_path}/{copy}").first() for copy in ("model", "release")]
    assert ratio[0].rework_cost_to_revenue == pytest.approx(ratio[1].rework_cost_to_revenue, rel=1e-4)
    assert ratio[0].nc_count == ratio[1].nc_count
