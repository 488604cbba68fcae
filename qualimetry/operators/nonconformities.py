"""Lifecycle, risk and cost columns of non-conformities (NCs)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualimetry.config import DEFAULT, ModelConfig
from qualimetry.functions.dates import days_between, rounded_day
from qualimetry.functions.text import parse_cost, parse_int_text


def closing_time(concluded_ts: Column, verified_ts: Column) -> Column:
    """Verification time when it is at or after conclusion, otherwise conclusion time.

    NULL while the NC is not concluded, even if a verification exists.
    """
    return F.when(verified_ts >= concluded_ts, verified_ts).otherwise(concluded_ts)


def methodology(opened_ts: Column, config: ModelConfig = DEFAULT) -> Column:
    """PFMEA before the cut-over date, GUT from then on (and for an unknown date)."""
    return F.when(opened_ts < F.lit(config.cutover).cast("timestamp_ntz"), F.lit("PFMEA")).otherwise(F.lit("GUT"))


def risk_band(score: Column, method: Column, config: ModelConfig = DEFAULT) -> Column:
    """Label of the first band whose upper bound holds the score; NULL above the top band."""

    def chain(bands):
        expr = None
        for label, bound in bands:
            cond = score <= F.lit(bound)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        return expr

    return F.when(method == F.lit("PFMEA"), chain(config.pfmea_bands)).otherwise(chain(config.gut_bands))


def derive_nc_columns(ncs: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Add the fact columns computed from an NC's own fields.

    opened_date, concluded, closed_date, resolution_days (days between the
    rounded opening and closing days), methodology, score1-3 (integers, empty
    or malformed text NULL), risk_score (product, empty counting 0), risk_band
    and cost (Brazilian money text as decimal).
    """
    closing = closing_time(F.col("concluded_ts"), F.col("verified_ts"))
    scores = [parse_int_text(f"score{i}_text", empty_as_zero=False) for i in (1, 2, 3)]
    product_terms = [parse_int_text(f"score{i}_text", empty_as_zero=True).cast("bigint") for i in (1, 2, 3)]
    return (
        ncs.withColumn("__closing_ts", closing)
        .withColumn("__method", methodology(F.col("opened_ts"), config))
        .withColumn("__risk", product_terms[0] * product_terms[1] * product_terms[2])
        .select(
            "*",
            F.to_date("opened_ts").alias("opened_date"),
            F.col("concluded_ts").isNotNull().cast("int").alias("concluded"),
            F.to_date("__closing_ts").alias("closed_date"),
            days_between(rounded_day("__closing_ts"), rounded_day("opened_ts")).alias("resolution_days"),
            F.col("__method").alias("methodology"),
            scores[0].alias("score1"),
            scores[1].alias("score2"),
            scores[2].alias("score3"),
            F.col("__risk").alias("risk_score"),
            risk_band(F.col("__risk"), F.col("__method"), config).alias("risk_band"),
            parse_cost("cost_text").alias("cost"),
        )
        .drop("__closing_ts", "__method", "__risk")
    )
