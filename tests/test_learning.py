"""Held-out bars, determinism and text invariance of the learned NC models."""

import math

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from oracle import data_dir
from qualimetry.plans import learning
from qualimetry.sources.erp import ErpSource


def test_family_classifier_bar_and_repeatability(spark, tmp_path):
    folder = data_dir("sf0.01")
    out = learning.nc_family_text_classifier(spark, folder, target=str(tmp_path / "m1")).collect()
    again = learning.nc_family_text_classifier(spark, folder, target=str(tmp_path / "m2")).collect()
    assert sorted(out) == sorted(again)
    ncs = ErpSource(spark, folder).company("nonconformities").where(
        F.col("family").isNotNull() & (F.trim(F.coalesce("description", F.lit(""))) != "")
    )
    train = ncs.where(F.col("nc_id") % 5 != 0)
    top = train.groupBy("family").count().orderBy(F.desc("count")).first()[1] / train.count()
    accuracy = sum(r.family == r.predicted_family for r in out) / len(out)
    assert accuracy >= top - 0.01
    assert {r.nc_id for r in out} == {r.nc_id for r in ncs.where(F.col("nc_id") % 5 == 0).collect()}
    # Case and surrounding white space of a description do not change the prediction.
    model = PipelineModel.load(str(tmp_path / "m1" / "model"))
    held = ncs.where(F.col("nc_id") % 5 == 0)
    plain = model.transform(held.select("nc_id", F.trim("description").alias("text"))).select("nc_id", "predicted_family")
    shouted = model.transform(
        held.select("nc_id", F.concat(F.lit("  "), F.upper(F.trim("description")), F.lit(" \t")).alias("text"))
    ).select("nc_id", "predicted_family")
    assert sorted(plain.collect()) == sorted(shouted.collect())


def test_rework_classifier_log_loss_bar(spark, tmp_path):
    folder = data_dir("sf0.01")
    scored = learning.nc_rework_classifier(spark, folder, target=str(tmp_path / "r")).collect()
    train = learning.rework_examples(spark, folder).where(F.col("nc_id") % 5 != 0)
    rate = train.agg(F.avg("label")).first()[0]

    def loss(p, y):
        p = min(max(p, 1e-15), 1 - 1e-15)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(r.p_rework, r.label) for r in scored) / len(scored)
    base_loss = sum(loss(rate, r.label) for r in scored) / len(scored)
    assert model_loss <= base_loss + 0.01
    assert all(0 <= r.p_rework <= 1 and r.predicted == int(r.p_rework >= 0.5) for r in scored)


def test_forecast_shape(spark):
    rows = learning.nc_monthly_forecast(spark, data_dir("sf0.01"), horizon=3).collect()
    by_segment = {}
    for r in rows:
        by_segment.setdefault(r.segment, []).append(r)
    assert all(len(v) == 3 for v in by_segment.values())
    assert all(r.forecast_ncs >= 0 for r in rows)


def test_training_rows_lie_in_no_more_partitions_than_cores(spark):
    rows = learning.for_training(spark.range(1000).repartition(200))
    assert rows.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism and rows.count() == 1000
