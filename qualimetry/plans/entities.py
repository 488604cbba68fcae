"""Customer ids that are one business: connected components over shared tax ids and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.functions.unicode_text import normalised_name
from qualimetry.operators.components import connected_components
from qualimetry.sources.erp import ErpSource


def customer_entity_groups_df(src: ErpSource) -> DataFrame:
    customers = src.company("customers")
    tax = F.trim("tax_id")
    name = normalised_name("customer_name")
    links = (
        customers.select(
            F.col("customer_id").alias("node"),
            F.when(tax.isNotNull() & (tax != ""), F.concat(F.lit("tax:"), tax)).alias("k_tax"),
            F.when(name.isNotNull(), F.concat(F.lit("name:"), name)).alias("k_name"),
        )
        .select("node", F.explode(F.array("k_tax", "k_name")).alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
    )
    nodes = customers.select(F.col("customer_id").alias("node")).distinct()
    # Ids without any key are single-node components.
    all_links = links.unionByName(nodes.select("node", F.concat(F.lit("id:"), F.col("node").cast("string")).alias("key")))
    # Ids that share a key are linked to the key's smallest id, so a common key adds one link per id.
    smallest = all_links.groupBy("key").agg(F.min("node").alias("b"))
    found = connected_components(all_links.join(smallest, "key").select(F.col("node").alias("a"), "b"))
    least = found.groupBy("component").agg(F.min("node").alias("label"))
    labels = found.join(least, "component").select("node", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("customer_id"), F.col("label").alias("group_id"), "group_size"
    )


def customer_entity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group id (smallest member id) and size of the business each company customer id belongs to."""
    return customer_entity_groups_df(ErpSource(spark, source))
