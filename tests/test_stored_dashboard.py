"""The dashboard answered from a published model, and refreshing that model."""

from collections import Counter

from oracle import _norm, assert_same_rows, data_dir
from qualimetry.plans import dashboard, kpis, model_store


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def test_dashboard_reads_stored_facts_only(spark, tmp_path):
    folder, target = data_dir("sf0.01"), str(tmp_path / "model")
    found = dashboard.dashboard_from_stored_model(spark, folder, target=target)
    assert_same_rows(found, dashboard.DASHBOARD_FROM_STORED_MODEL_SQL, folder)
    assert all(target in f for f in found.inputFiles())
    choice = {"segments": kpis.DEFAULT_SEGMENTS, "period": kpis.DEFAULT_PERIOD}
    measures = [c for c in found.columns if c not in dashboard.GROUP_COLUMNS]
    assert _rows(found.where("grouping = 'total'").select(measures)) == _rows(kpis.kpi_summary(spark, target, **choice))
    assert _rows(found.where("grouping = 'customer'").select("customer_id", *measures)) == _rows(kpis.kpi_by_customer(spark, target, **choice))


def test_multiset_changes_count_repeated_rows_and_nulls(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (2, None), (2, None), (4, None)], "k int, v string")
    assert tuple(model_store.multiset_changes(old, new).first()) == (4, 4, 2, 2)
    assert tuple(model_store.multiset_changes(old.limit(0), new.limit(0)).first()) == (0, 0, 0, 0)


def test_extract_is_recognised_by_its_listing(spark, tmp_path):
    for name in model_store.ERP_SCHEMAS:  # not Parquet at all: the files are never opened
        (tmp_path / f"{name}.parquet").write_text(name)
    first = model_store.extract_label(spark, str(tmp_path))
    assert first == model_store.extract_label(spark, f"{tmp_path}/")
    (tmp_path / "quotes.parquet").write_text("newer")
    assert first != model_store.extract_label(spark, str(tmp_path))
