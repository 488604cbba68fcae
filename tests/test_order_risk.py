"""What is known of a work order at its creation, and the bar of the risk model."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from oracle import data_dir, duck_rows
from qualimetry.plans import order_risk
from qualimetry.sources.erp import ERP_SCHEMAS, ErpSource

LABELS_SQL = """
SELECT w.work_order_id, CAST(count(n.nc_id) > 0 AS int)
FROM work_orders w
LEFT JOIN nonconformities n ON n.company_id = 1 AND n.work_order_id = w.work_order_id AND n.opened_ts <= w.created_ts + INTERVAL 90 DAYS
WHERE w.company_id = 1
GROUP BY w.work_order_id
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_labels(spark, scale):
    got = order_risk.order_examples(ErpSource(spark, data_dir(scale))).select("work_order_id", "label").collect()
    assert sorted(map(tuple, got)) == sorted(duck_rows(LABELS_SQL, data_dir(scale))[1])


def test_history_counts_earlier_ncs_of_other_orders_only(spark, tmp_path):
    day = lambda text: dt.datetime.fromisoformat(text)
    rows = {
        "work_orders": [
            (1, 1, "10", None, "G1", "a", day("2024-01-10")),
            (2, 1, "e11", None, "G1", "A ", day("2024-03-05")),
            (3, 1, "12", None, None, "a", day("2025-02-01")),
            (4, 2, "13", None, "G1", "a", day("2024-03-05")),
        ],
        "quote_lines": [("G1", 1, 7, 1, "Seg", "q", None, None)],
        "quotes": [(7, 1, 50, "old", "GANHOU", 0, day("2023-01-01")), (7, 1, 60, "new", "GANHOU", 1, day("2023-01-01"))],
        # One NC before its own order was created, one in the month of order 2, one too late for a label.
        "nonconformities": [(i, 1, order, *[None] * 3, day(at) if at else None, *[None] * 7) for i, order, at in [
            (1, 1, "2024-01-20"), (2, 2, "2024-02-01"), (3, 1, "2024-03-01"), (4, 3, "2025-06-01"), (5, 3, None), (6, None, "2024-02-01"),
        ]],
    }
    for name, table in rows.items():
        spark.createDataFrame(table, ERP_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r.work_order_id: r for r in order_risk.order_examples(ErpSource(spark, str(tmp_path))).collect()}
    assert {i: (r.label, r.structural, r.customer, r.segment, r.item_ncs, r.customer_ncs) for i, r in got.items()} == {
        1: (1, 0.0, "60", "SEG", 0, 0), 2: (1, 1.0, "60", "SEG", 1, 1), 3: (0, 0.0, "?", "?", 2, 0),
    }


def test_log_loss_bar_and_stored_model(spark, tmp_path):
    scored = order_risk.work_order_nc_risk(spark, data_dir("sf0.01"), target=str(tmp_path)).collect()
    examples = spark.read.parquet(str(tmp_path / "examples"))
    rate = examples.where("created_ts < timestamp_ntz '2024-10-01'").agg(F.avg("label")).first()[0]
    period = examples.where("created_ts >= timestamp_ntz '2025-01-01' and created_ts < timestamp_ntz '2025-10-01'")
    assert sorted(r.work_order_id for r in scored) == sorted(r.work_order_id for r in period.collect())
    loss = lambda pairs: -sum(math.log(p if label else 1 - p) for p, label in pairs) / len(scored)
    got = loss((r.p_nc, r.label) for r in scored)
    assert got <= loss((rate, r.label) for r in scored) + 0.01
    stored = [json.loads(line) for f in (tmp_path / "metrics").glob("*.json") for line in f.read_text().splitlines()]
    assert stored[0]["held_out_log_loss"] == pytest.approx(got)
