"""Learned NC models with Spark ML: defect family from text, rework risk at opening, monthly forecast.

Training and scoring are Spark ML pipelines (feature transformers and
estimators that run on executors); models are saved under the shared
checkpoint folder together with a one-row metrics table of the held-out
score. The split is by NC id: ids divisible by ``holdout_every`` are held
out, all others train.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    IDF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.functions.dates import month_start
from qualimetry.functions.text import norm_key
from qualimetry.plans.model import model_for
from qualimetry.plans.storage import new_run_dir
from qualimetry.sources.erp import ErpSource

WORDS = r"[^\p{L}\p{N}]+"


def _split(df: DataFrame, holdout_every: int) -> tuple[DataFrame, DataFrame]:
    held = F.pmod(F.col("nc_id"), F.lit(holdout_every)) == 0
    return df.where(~held), df.where(held)


def for_training(examples: DataFrame) -> DataFrame:
    """The examples in at most one partition per core.

    Every step of an optimiser sends partial gradients, as long as the feature
    vector, to the driver; their number grows with that of the partitions.
    """
    return examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)


def save_model(spark: SparkSession, model, metrics: dict, job: str, target: str | None) -> str:
    out = target or new_run_dir(spark, job)
    model.write().save(f"{out}/model")
    spark.createDataFrame([metrics]).coalesce(1).write.json(f"{out}/metrics")
    return out


def nc_family_text_classifier(
    spark: SparkSession, source: str, holdout_every: int = 5, target: str | None = None
) -> DataFrame:
    """Suggest an NC's defect family from its description; predictions for held-out NCs.

    Words are runs of letters and digits, lower-cased, so case and
    surrounding white space never change a prediction. TF-IDF features feed
    a multinomial logistic regression, which is deterministic.
    """
    ncs = ErpSource(spark, source).company("nonconformities")
    examples = ncs.where(F.col("family").isNotNull() & (F.trim(F.coalesce("description", F.lit(""))) != "")).select(
        "nc_id", "family", F.trim("description").alias("text")
    )
    train, held = _split(examples, holdout_every)
    indexer = StringIndexer(inputCol="family", outputCol="label").fit(train)
    features = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=WORDS, toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="features"),
    ]).fit(train)
    logistic = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=50)
    grid = [0.03, 1.0, 30.0]
    prepared = for_training(features.transform(indexer.transform(train)))
    search = CrossValidator(
        estimator=logistic,
        estimatorParamMaps=ParamGridBuilder().addGrid(logistic.regParam, grid).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"),
        numFolds=3,
        seed=17,
    ).fit(prepared)
    # Regularisation by 3-fold cross-validation on the training rows, preferring
    # the strongest within 0.01 of the best accuracy. Intercepts are not
    # penalised, so uninformative text falls back to the family prior.
    best = max(search.avgMetrics)
    reg = max(a for a, m in zip(grid, search.avgMetrics) if m >= best - 0.01)
    chosen = logistic.copy().setRegParam(reg).fit(prepared)
    labels = indexer.labels
    # Prediction needs the feature and model stages only, not the label indexer.
    predictor = PipelineModel(
        stages=list(features.stages) + [chosen, IndexToString(inputCol="prediction", outputCol="predicted_family", labels=labels)]
    )
    predicted = predictor.transform(held).select("nc_id", "family", "predicted_family")
    accuracy = predicted.agg(F.avg((F.col("family") == F.col("predicted_family")).cast("double"))).first()[0]
    metrics = {"held_out_accuracy": accuracy, "families": len(labels), "reg_param": reg}
    save_model(spark, predictor, metrics, "nc_family_text_classifier", target)
    return predicted


def rework_examples(spark: SparkSession, source: str) -> DataFrame:
    """One row per NC: what is known when it is opened, and whether it became rework with a cost."""
    model = model_for(spark, source)
    # Quote versions may repeat an NC under another customer; the smallest customer id counts, so runs agree.
    rest = [c for c in model.nc.columns if c not in ("nc_id", "customer_id")]
    first = F.min(F.struct(F.col("customer_id").isNull(), "customer_id", *rest)).alias("__first")
    fact = model.nc.groupBy("nc_id").agg(first).select("nc_id", *[F.col(f"__first.{c}").alias(c) for c in ["customer_id", *rest]])
    text = model.source.company("nonconformities").select("nc_id", F.coalesce(F.trim("description"), F.lit("")).alias("text"))
    return fact.join(text, "nc_id", "left").select(
        "nc_id",
        (F.col("cost").isNotNull() & (F.col("cost") != 0)).cast("int").alias("label"),
        F.coalesce(norm_key("segment"), F.lit("?")).alias("segment"),
        F.coalesce(F.col("customer_id").cast("string"), F.lit("?")).alias("customer"),
        F.coalesce("family", F.lit("?")).alias("family"),
        F.coalesce("phase", F.lit("?")).alias("phase"),
        F.coalesce("methodology", F.lit("?")).alias("methodology"),
        F.coalesce(F.month("opened_date"), F.lit(0)).cast("double").alias("month"),
        *[F.coalesce(F.col(f"score{i}"), F.lit(-1)).cast("double").alias(f"s{i}") for i in (1, 2, 3)],
        "text",
    )


def nc_rework_classifier(
    spark: SparkSession, source: str, holdout_every: int = 5, target: str | None = None
) -> DataFrame:
    """Probability that an NC turns into rework with a cost, learned from what is known at opening.

    Categorical fields are one-hot encoded, scores and month used as
    numbers, the customer and the description's words hashed; a logistic
    regression gives p_rework, its regularisation chosen by 3-fold
    cross-validated log loss on the training rows. Cost, conclusion and
    closing dates are never features.
    """
    examples = rework_examples(spark, source)
    train, held = _split(examples, holdout_every)
    cats = ["segment", "family", "phase", "methodology"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"),
        FeatureHasher(inputCols=["customer"], outputCol="customer_v", numFeatures=1 << 12),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=WORDS, toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 12),
        VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["customer_v", "month", "s1", "s2", "s3", "tf"], outputCol="features"),
    ]).fit(train)
    logistic = LogisticRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0, maxIter=100)
    search = CrossValidator(
        estimator=logistic,
        estimatorParamMaps=ParamGridBuilder().addGrid(logistic.regParam, [0.3, 3.0, 30.0]).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss"),
        numFolds=3,
        seed=17,
    ).fit(for_training(pipeline.transform(train)))
    model = PipelineModel(stages=list(pipeline.stages) + [search.bestModel])
    p = vector_to_array(F.col("probability"))[1]
    scored = model.transform(held).select(
        "nc_id", p.alias("p_rework"), (p >= 0.5).cast("int").alias("predicted"), "label"
    )
    eps = 1e-15
    q = F.least(F.greatest("p_rework", F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("label") * F.log(q) + (1 - F.col("label")) * F.log(1 - q))
    held_loss = scored.agg(F.avg(loss)).first()[0]
    rate = train.agg(F.avg("label")).first()[0]
    save_model(spark, model, {"held_out_log_loss": held_loss, "training_rework_rate": rate}, "nc_rework_classifier", target)
    return scored


def nc_monthly_forecast(spark: SparkSession, source: str, horizon: int = 3, half_life: float = 12.0) -> DataFrame:
    """Forecast NCs opened per segment for the ``horizon`` months after the last month with any NC.

    Monthly counts are filled with zeros from a segment's first month to that
    last month, which is the same for all segments. The forecast is a
    least-squares trend over the whole history, floored at zero, in which a
    month weighs half as much as one ``half_life`` months later.
    """
    nc = model_for(spark, source).nc.where(F.col("opened_date").isNotNull())
    monthly = nc.groupBy(norm_key("segment").alias("segment"), month_start("opened_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("ncs")
    )
    last = monthly.agg(F.max("month_start")).first()[0]
    span = monthly.groupBy("segment").agg(F.min("month_start").alias("lo")).withColumn("hi", F.lit(last).cast("date"))
    months = span.select("segment", "hi", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    idx = F.months_between("month_start", "hi").cast("int")
    series = (
        months.join(monthly, ["segment", "month_start"], "left")
        .select("segment", "hi", idx.alias("t"), F.coalesce("ncs", F.lit(0)).cast("double").alias("y"))
        .withColumn("w", F.pow(F.lit(0.5), -F.col("t") / F.lit(half_life)))
    )
    mean = lambda x: F.sum(F.col("w") * x) / F.sum("w")
    t, y = F.col("t"), F.col("y")
    fit = series.groupBy("segment", "hi").agg(
        mean(t).alias("mt"), mean(y).alias("my"), mean(t * y).alias("mty"), mean(t * t).alias("mtt"), F.count(F.lit(1)).alias("n"),
    ).withColumns({"cty": F.col("mty") - F.col("mt") * F.col("my"), "vt": F.when(F.col("n") > 1, F.col("mtt") - F.col("mt") * F.col("mt")).otherwise(0.0)})
    slope = F.when(F.col("vt") > 0, F.col("cty") / F.col("vt")).otherwise(F.lit(0.0))
    ahead = fit.select("segment", "hi", "mt", "my", slope.alias("trend"), "n", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select(
        "segment",
        F.add_months("hi", F.col("h")).alias("month_start"),
        F.col("h").alias("months_ahead"),
        F.greatest(F.col("my") + F.col("trend") * (F.col("h") - F.col("mt")), F.lit(0.0)).alias("forecast_ncs"),
        "trend",
        F.col("n").alias("history_months"),
    )
