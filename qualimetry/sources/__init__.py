"""Readers for the raw ERP extract."""

from qualimetry.sources.erp import ERP_SCHEMAS, ErpSource, SchemaMismatch, read_erp_table

__all__ = ["ERP_SCHEMAS", "ErpSource", "SchemaMismatch", "read_erp_table"]
