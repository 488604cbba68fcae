"""Manufacturing-quality analytics on Spark.

Builds a reporting model (segment and customer dimensions, invoice-line,
work-order and non-conformity facts, a calendar) from raw ERP tables and
evaluates the dashboard measures over it, all as DataFrame jobs.
"""

from qualimetry.config import ModelConfig

__all__ = ["ModelConfig"]
