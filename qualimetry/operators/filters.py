"""Row filters of the ERP extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualimetry.config import DEFAULT, ModelConfig
from qualimetry.functions.text import is_production_order, norm_key, not_excluded_segment


def filter_payment_terms(invoices: DataFrame) -> DataFrame:
    """Invoices whose payment terms are neither NULL, empty nor spaces only."""
    return invoices.where(F.rtrim("payment_terms") != F.lit(""))


def filter_non_structural(work_orders: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Work orders with a number that does not start with the structural prefix."""
    return work_orders.where(is_production_order("work_order_no", config.structural_prefix))


def filter_excluded_segment(df: DataFrame, column: str = "segment", config: ModelConfig = DEFAULT) -> DataFrame:
    """Rows with a segment other than customer-supplied material; NULL segments go too."""
    return df.where(not_excluded_segment(column, config.excluded_segment))


def filter_won_quotes(quotes: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Current versions of won quotes."""
    return quotes.where(
        (norm_key("stage") == F.lit(config.won_stage.upper()))
        & (F.col("status") == F.lit(config.current_status))
    )


def filter_segments(df: DataFrame, segments, column: str = "segment") -> DataFrame:
    """Rows whose segment is one of ``segments``, ignoring case and trailing spaces."""
    wanted = sorted({s.upper().rstrip(" ") for s in segments})
    return df.where(norm_key(column).isin(wanted))


def filter_period(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows whose date column lies in the inclusive range; NULL dates never match."""
    return df.where(F.col(column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
