"""A copy of the published model for outside eyes: other customers, other amounts, the same picture."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.plans.model_store import FACT_MONTH_COLUMN, MODEL_TABLES, model_table, month_part, publish_model
from qualimetry.plans.storage import new_run_dir

MONEY_COLUMNS = ("cost", "line_value")
ROUNDS = 4
HALF = 1 << 31


def disguised_id(value: Column, secret: str) -> Column:
    """Another number for each number from 0 to 2**62 - 1, above all of them.

    The two halves of the number are mixed in turn with digests of the other
    half and the secret. Each step can be undone with the secret, so different
    numbers stay different.
    """
    left, right = F.shiftright(value, 31), value.bitwiseAND(F.lit(HALF - 1))
    for i in range(ROUNDS):
        digest = F.sha2(F.concat(F.lit(f"{secret}/{i}/"), right.cast("string")), 256)
        mask = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").bitwiseAND(F.lit(HALF - 1))
        left, right = right, left.bitwiseXOR(mask)
    return F.lit(1 << 62) + F.shiftleft(left, 31) + right


def disguised(df: DataFrame, secret: str) -> DataFrame:
    """``df`` with customer ids and names replaced and money scaled; nulls and all other columns stay."""
    factor = F.lit(0.5 + 0.45 * int(hashlib.sha256(f"{secret}/money".encode()).hexdigest()[:12], 16) / 16**12).cast("decimal(9,8)")
    changed = {c: (F.col(c) * factor).cast(df.schema[c].dataType) for c in MONEY_COLUMNS if c in df.columns}
    if "customer_id" in df.columns:
        changed["customer_id"] = disguised_id(F.col("customer_id"), secret)
    if "customer_name" in df.columns:
        changed["customer_name"] = F.concat(F.lit("Customer "), F.substring(F.sha2(F.concat(F.lit(f"{secret}/name/"), "customer_name"), 256), 1, 32))
    return df.withColumns(changed)


def release_model(spark: SparkSession, model: str, release: str, secret: str) -> None:
    """Store the disguised tables of the model at ``model`` under ``release``; the dashboard reads them like the model itself.

    The secret decides all replacements and is not stored.
    """
    for name in MODEL_TABLES:
        part = FACT_MONTH_COLUMN.get(name)
        table = disguised(model_table(spark, model, name).read(), secret)
        model_table(spark, release, name).overwrite(table, month_part(part) if part else None)


def release_distorted_model(spark: SparkSession, source: str, secret: str | None = None, target: str | None = None) -> DataFrame:
    """Publish the extract and a disguised copy of the model beside it; returns the disguised NC fact.

    Without a ``secret`` a new one is drawn, which nobody can repeat.
    """
    target = target or new_run_dir(spark, "release_distorted_model")
    publish_model(spark, source, f"{target}/model")
    release_model(spark, f"{target}/model", f"{target}/release", secret or secrets.token_hex(32))
    return model_table(spark, f"{target}/release", "fact_nonconformities").read()
