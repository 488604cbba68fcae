"""Mixing of sources to target weights under a limit on repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualimetry.llm.tokens import WORD
from qualimetry.plans.storage import shared_dir

#: No source is read more often than this.
MAX_EPOCHS = 3
#: Parts that each source's documents are dealt into by a seeded hash, and passes that fill a target with them.
PARTS, PASSES = 1 << 14, 4


def source_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``, its share of the whole size by weight.

    A source whose share exceeds ``max_epochs`` times its size is held there
    and the excess goes to the others by weight, until none is above. Null,
    zero or negative weights get nothing. Each round is one small aggregate.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total, weights = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    level, held = (total or 0) / weights if weights else 0.0, -1
    while weights:
        above = weight * level > cap
        fixed, free, n = sources.agg(F.sum(F.when(above, cap).otherwise(0.0)), F.sum(F.when(above, 0.0).otherwise(weight)), F.count(F.when(above, 1))).first()
        if n == held or not free:
            break
        level, held = (total - fixed) / free, n
    return sources.withColumn("target", F.least(weight * F.lit(float(level)), cap))


def mix_sources(docs: DataFrame, weights: DataFrame, size: Column, max_epochs: float = MAX_EPOCHS, seed: int = 1, key: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix holds the document.

    ``weights`` has one row (``source``, ``weight``) per source, null included;
    a source that it lacks gets nothing. Every document of a source is taken
    the same whole number of times, and a seeded choice of documents once more,
    up to the target. Repeated rows are chosen together. Columns of the new
    names in the input are replaced.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop("source_size", "target", "copies")
    # All columns count, so that rows without a key are spread as well.
    hashable = [F.col(key), *(F.col(c) for c, kind in docs.dtypes if c != key and not any(x in kind for x in ("map<", "variant")))]
    part = F.pmod(F.xxhash64(F.lit(seed), *hashable), F.lit(PARTS)).cast("int")
    docs = docs.withColumn("__of", part).withColumn("size", F.coalesce(size, F.lit(0)).cast("long"))
    parts = docs.groupBy(F.col(source).alias("__source"), F.col("__of").alias("__part")).agg(F.sum("size").alias("__size")).checkpoint()
    sizes = parts.groupBy(F.col("__source").alias("source")).agg(F.sum("__size").alias("source_size"))
    named = weights.select(F.col("source").alias("__named"), "weight")
    targets = source_targets(sizes.join(named, F.col("source").eqNullSafe(F.col("__named")), "left").drop("__named").checkpoint(), max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    chosen = (
        parts.join(targets, F.col("__source").eqNullSafe(F.col("source"))).drop("source")
        .withColumns({"copies": whole, "__left": F.col("target") - whole * F.col("source_size")})
    )
    # Each pass takes parts in order while they fit; what is left is less than the next part, so later passes use smaller ones.
    one = Window.partitionBy("__source")
    for turn in range(PASSES):
        fits = F.col("__size") <= F.col("__left") if turn == 0 else (F.col("copies") == whole) & (F.col("__size") <= F.col("__left"))
        chosen = chosen.withColumn("__upto", F.when(fits, F.sum(F.when(fits, F.col("__size"))).over(one.orderBy("__part"))))
        took = F.coalesce(F.col("__upto") <= F.col("__left"), F.lit(False)) & (F.col("copies") < max_epochs)
        chosen = chosen.withColumn("__took", took).withColumns({
            "copies": F.col("copies") + F.col("__took").cast("int"),
            "__left": F.col("__left") - F.coalesce(F.sum(F.when(F.col("__took"), F.col("__size"))).over(one), F.lit(0)),
        })
    chosen = (
        chosen
        .select("__source", "__part", "source_size", "target", F.col("copies").cast("int").alias("copies"))
    )
    return docs.join(chosen, F.col(source).eqNullSafe(F.col("__source")) & (F.col("__of") == F.col("__part"))).drop("__of", "__source", "__part")


def rotating_weights(docs: DataFrame, source: str = "source") -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, null last."""
    names = docs.select(F.col(source).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return names.select("source", ((place - 1) % 3 + 1).alias("weight"))


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """What a mix of all documents takes of each, with sources weighted 1, 2 and 3 in turn."""
    shared_dir(spark)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count().alias("n")).checkpoint()
    mixed = mix_sources(sized, rotating_weights(sized), F.col("n"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
