"""The reporting model: dimensions and facts over one ERP extract."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.config import DEFAULT, ModelConfig
from qualimetry.functions.dates import month_parts
from qualimetry.functions.text import norm_key, parse_int_text
from qualimetry.operators.filters import filter_period, filter_segments
from qualimetry.plans.facts import (
    fact_invoice_lines_df,
    fact_nonconformities_df,
    fact_work_orders_df,
)
from qualimetry.sources.erp import ErpSource
from qualimetry.sources.snapshot_table import SnapshotTable


class QualityModel:
    """Lazy facts of one extract, each defined once and shared by every report.

    ``nc``, ``work_orders`` and ``invoices`` are the three facts (the
    work-order fact unsorted); ``invoice_work_order_num`` adds the parsed
    work-order number that links revenue to segments and customers.
    """

    def __init__(self, source: ErpSource):
        self.source = source
        self.spark = source.spark
        self.config = source.config

    @classmethod
    def from_path(cls, spark: SparkSession, path: str, config: ModelConfig = DEFAULT) -> "QualityModel":
        """The model over a raw extract, or the stored facts if ``path`` holds a published model."""
        source = ErpSource(spark, path, config)
        published = PublishedModel(source)
        return published if published.table("fact_nonconformities").snapshot() else cls(source)

    @cached_property
    def nc(self) -> DataFrame:
        return fact_nonconformities_df(self.source)

    @cached_property
    def work_orders(self) -> DataFrame:
        return fact_work_orders_df(self.source, sort=False)

    @cached_property
    def invoices(self) -> DataFrame:
        return fact_invoice_lines_df(self.source)

    def nc_opened(self, start, end) -> DataFrame:
        """NCs opened from ``start`` to ``end``, both included."""
        return filter_period(self.nc, "opened_date", start, end)

    def invoices_issued(self, start, end) -> DataFrame:
        """Invoice fact rows issued from ``start`` to ``end``, both included."""
        return filter_period(self.invoices, "issued_date", start, end)

    def invoices_with_num(self) -> DataFrame:
        """Invoice fact rows with ``work_order_num``, their work-order number read as an integer."""
        return self.invoices.withColumn("work_order_num", parse_int_text("work_order_no"))

    def work_order_groups(self, key: str, segments: Sequence[str] | None = None) -> DataFrame:
        """Distinct (work_order_num, key) pairs of the work-order fact, segment normalised.

        Revenue reaches segments and customers only through these pairs; an
        invoice counts once in each group its number belongs to. With
        ``segments`` only work orders of those segments count.
        """
        wo = self.work_orders if segments is None else filter_segments(self.work_orders, segments)
        value = norm_key("segment") if key == "segment" else F.col(key)
        return wo.where(F.col("work_order_num").isNotNull()).select("work_order_num", value.alias(key)).distinct()


class PublishedModel(QualityModel):
    """The facts as a published model stores them; no table of the raw extract is read."""

    def table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.source.root}/{name}", partitioned=True)

    @cached_property
    def nc(self) -> DataFrame:
        return self.table("fact_nonconformities").read()

    @cached_property
    def work_orders(self) -> DataFrame:
        return self.table("fact_work_orders").read()

    @cached_property
    def invoices(self) -> DataFrame:
        return self.table("fact_invoice_lines").read()

    # Facts are stored by month, so a period opens only the folders of its months.
    def nc_opened(self, start, end) -> DataFrame:
        return filter_period(self.table("fact_nonconformities").read(parts=month_parts(start, end)), "opened_date", start, end)

    def invoices_issued(self, start, end) -> DataFrame:
        return filter_period(self.table("fact_invoice_lines").read(parts=month_parts(start, end)), "issued_date", start, end)


def model_for(spark: SparkSession, source: str, config: ModelConfig = DEFAULT) -> QualityModel:
    return QualityModel.from_path(spark, source, config)
