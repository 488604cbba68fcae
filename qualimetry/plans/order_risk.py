"""How likely a new work order is to receive a non-conformity, so that inspection can be planned ahead."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.functions.text import is_structural, norm_key
from qualimetry.plans.learning import for_training, save_model
from qualimetry.plans.storage import new_run_dir
from qualimetry.sources.erp import ErpSource

#: Months of earlier NCs that count as the history of an item, customer or segment.
HISTORY_MONTHS = 12
HISTORIES = ("item", "customer", "segment")


def _month_number(ts: str) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def order_examples(source: ErpSource, within_days: int = 90) -> DataFrame:
    """One row per work order: what is known when it is created, and whether it received an NC.

    ``label`` is 1 if an NC on the order was opened at most ``within_days``
    days after its creation. ``item_ncs``, ``customer_ncs`` and
    ``segment_ncs`` count the NCs that other orders of the same item, customer
    or segment received in the twelve whole months before; nothing that
    happened later is a feature. An order without quote line has the value ``?``.
    """
    config = source.config
    quotes = source.company("quotes").groupBy("quote_id").agg(F.min_by("customer_id", F.struct(-F.col("status"), "customer_id")).alias("customer_id"))
    lines = source.company("quote_lines").select("quote_line_guid", "quote_id", "segment", F.col("qty").cast("double").alias("qty")).join(quotes, "quote_id", "left")
    # Orders without quote line get a key of their own each, so that they spread over the join's partitions.
    line = F.coalesce("quote_line_guid", F.col("work_order_id").cast("string")).alias("quote_line_guid")
    orders = source.company("work_orders").select(
        "work_order_id", "created_ts", line, F.coalesce(norm_key("item_code"), F.lit("?")).alias("item"),
        F.coalesce(is_structural("work_order_no", config.structural_prefix), F.lit(False)).cast("double").alias("structural"),
    )
    orders = orders.join(lines, "quote_line_guid", "left").select(
        "work_order_id", "created_ts", "item", "structural", _month_number("created_ts").alias("month"),
        F.coalesce(F.col("customer_id").cast("string"), F.lit("?")).alias("customer"), F.coalesce(norm_key("segment"), F.lit("?")).alias("segment"),
        F.log1p(F.greatest(F.coalesce("qty", F.lit(0.0)), F.lit(0.0))).alias("quantity"),
    )
    ncs = source.company("nonconformities").where("work_order_id is not null and opened_ts is not null").select("work_order_id", "opened_ts")
    received = ncs.join(orders, "work_order_id").withColumn("opened", _month_number("opened_ts"))
    in_time = F.col("opened_ts") <= F.col("created_ts") + F.make_dt_interval(F.lit(within_days))
    earlier = F.col("opened").between(F.col("month") - HISTORY_MONTHS, F.col("month") - 1)
    own = received.groupBy("work_order_id").agg(F.max(in_time.cast("int")).alias("label"), F.count_if(earlier).alias("own"))
    examples = orders.join(own, "work_order_id", "left").fillna(0, ["label", "own"])
    for name in HISTORIES:
        monthly = received.groupBy(name, "opened").agg(F.count(F.lit(1)).alias("ncs"))
        later = F.explode(F.sequence(F.col("opened") + 1, F.col("opened") + HISTORY_MONTHS)).alias("month")
        known = monthly.select(name, "ncs", later).groupBy(name, "month").agg(F.sum("ncs").alias("ncs"))
        examples = examples.join(known, [name, "month"], "left").withColumn(f"{name}_ncs", F.coalesce("ncs", F.lit(0)) - F.col("own")).drop("ncs")
    return examples.select("work_order_id", "created_ts", "label", "structural", "quantity", *HISTORIES, *[f"{name}_ncs" for name in HISTORIES])


def work_order_nc_risk(
    spark: SparkSession, source: str, learn_before: str = "2024-10-01", score_from: str = "2025-01-01", score_before: str = "2025-10-01", target: str | None = None
) -> DataFrame:
    """Probability that a work order receives an NC within 90 days, for the orders created in the scored period.

    A logistic regression learns from the orders created before
    ``learn_before``. Its regularisation is the one that predicts the last
    quarter of those orders best when learned from the rest, as in use the
    model always looks ahead. The examples, the model and the log loss over
    the scored orders are stored.
    """
    out = target or new_run_dir(spark, "work_order_nc_risk")
    order_examples(ErpSource(spark, source)).write.parquet(f"{out}/examples")
    examples = spark.read.parquet(f"{out}/examples")
    for name in HISTORIES:
        examples = examples.withColumn(f"{name}_ncs", F.log1p(f"{name}_ncs"))
    created = F.col("created_ts")
    date = lambda text: F.lit(text).cast("timestamp_ntz")
    known = examples.where(created < date(learn_before))
    scored = examples.where((created >= date(score_from)) & (created < date(score_before)))

    hasher = FeatureHasher(inputCols=["structural", "quantity", *HISTORIES, *[f"{name}_ncs" for name in HISTORIES]], outputCol="features", numFeatures=1 << 14)
    logistic = LogisticRegression(labelCol="label", family="binomial", maxIter=50)
    loss = MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss")
    days = known.select(F.unix_date(F.to_date("created_ts")).alias("day"))
    border = F.date_from_unix_date(F.lit(int(days.approxQuantile("day", [0.75], 0.001)[0])))
    first, last = (for_training(hasher.transform(known.where(part))) for part in (created < border, created >= border))
    strength = min((30.0, 3.0, 0.3, 0.03), key=lambda s: loss.evaluate(logistic.copy({logistic.regParam: s}).fit(first).transform(last)))
    model: PipelineModel = Pipeline(stages=[hasher, logistic.setRegParam(strength)]).fit(for_training(known))

    predicted = model.transform(scored)
    rate = known.agg(F.avg("label")).first()[0]
    save_model(spark, model, {"held_out_log_loss": loss.evaluate(predicted), "training_nc_rate": rate, "reg_param": strength}, "work_order_nc_risk", out)
    return predicted.select("work_order_id", vector_to_array("probability")[1].alias("p_nc"), "label")
