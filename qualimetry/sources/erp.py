"""Declared schemas of the twelve ERP tables and a company-scoped reader.

Every table is multi-company; the reporting model reads one company, so the
reader applies the company predicate right at the scan, where Parquet can use
it for row-group skipping.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from qualimetry.config import DEFAULT, ModelConfig


_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(18,2)": DecimalType(18, 2),
}


def _schema(columns: str) -> StructType:
    """Schema from "name type, name type, ..." using the few types of the extract."""
    fields = []
    for part in columns.split(", "):
        name, type_name = part.split(" ")
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# Column names and types of the raw extract, in file order.
ERP_SCHEMAS: dict[str, StructType] = {
    "segment_types": _schema("segment_id bigint, company_id int, segment string"),
    "customers": _schema(
        "customer_id bigint, company_id int, customer_name string, tax_id string, state string"
    ),
    "quotes": _schema(
        "quote_id bigint, company_id int, customer_id bigint, customer_name string, "
        "stage string, status int, created_ts timestamp_ntz"
    ),
    "quote_lines": _schema(
        "quote_line_guid string, company_id int, quote_id bigint, line_no int, segment string, "
        "item_code string, qty decimal(18,2), qty_billed decimal(18,2)"
    ),
    "work_orders": _schema(
        "work_order_id bigint, company_id int, work_order_no string, title string, "
        "quote_line_guid string, item_code string, created_ts timestamp_ntz"
    ),
    "process_steps": _schema(
        "step_id bigint, company_id int, work_order_id bigint, seq int, workstation string"
    ),
    "time_entries": _schema(
        "entry_id bigint, company_id int, step_id bigint, operator_id bigint, "
        "entry_ts timestamp_ntz, minutes int, recorded_ts timestamp_ntz, note string"
    ),
    "invoices": _schema(
        "invoice_no bigint, company_id int, issued_ts timestamp_ntz, cancelled boolean, "
        "status_text string, cfop string, inbound boolean, outbound boolean, payment_terms string"
    ),
    "invoice_lines": _schema(
        "invoice_no bigint, company_id int, item_code string, product string, qty decimal(18,2), "
        "unit string, amount decimal(18,2), tax_amount decimal(18,2), quote_line_guid string"
    ),
    "invoice_refs": _schema("invoice_no bigint, company_id int, referenced_invoice_no bigint"),
    "billing_orders": _schema(
        "billing_order_id bigint, company_id int, invoice_no bigint, status int, created_ts timestamp_ntz"
    ),
    "nonconformities": _schema(
        "nc_id bigint, company_id int, work_order_id bigint, work_order_label string, family string, "
        "phase string, opened_ts timestamp_ntz, concluded_ts timestamp_ntz, verified_ts timestamp_ntz, "
        "score1_text string, score2_text string, score3_text string, cost_text string, description string"
    ),
}


#: How many files have their schema read at the same time.
FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A source file lacks a declared column, stores it with another type or has a column that is not declared."""


def _check_schema(name: str, found: StructType, declared: StructType) -> None:
    have: dict[str, DataType] = {f.name: f.dataType for f in found.fields}
    problems = []
    for want in declared.fields:
        got = have.get(want.name)
        if got is None:
            problems.append(f"missing column {want.name}")
        elif got != want.dataType:
            problems.append(f"column {want.name} is {got.simpleString()}, declared {want.dataType.simpleString()}")
    problems += [f"undeclared column {name}" for name in have if name not in declared.names]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_erp_table(spark: SparkSession, path: str, name: str, verify: bool = True) -> DataFrame:
    """Read one raw table with its declared schema.

    With ``verify`` the schema in the footer of each of its Parquet files is
    compared first (a metadata read, no data scan); a missing, mistyped or
    undeclared column in any file raises SchemaMismatch instead of silently
    reading NULLs.
    """
    declared = ERP_SCHEMAS[name]
    table = spark.read.schema(declared).parquet(path)
    if verify:
        # A merged schema would hide a column that only some files lack.
        with ThreadPool(FOOTERS_AT_ONCE) as pool:
            for file, found in pool.imap_unordered(lambda f: (f, spark.read.parquet(unquote(f)).schema), table.inputFiles()):
                _check_schema(f"{name} ({file})", found, declared)
    return table


class ErpSource:
    """The raw extract of one ERP, laid out as ``{root}/{table}.parquet``.

    ``table(name)`` returns all companies; ``company(name)`` the rows of the
    configured company only. DataFrames are created once per source object,
    so a plan that reads a table twice shares one scan definition.
    """

    def __init__(self, spark: SparkSession, root: str, config: ModelConfig = DEFAULT, verify: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.config = config
        self.verify = verify
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_erp_table(self.spark, self.path(name), name, verify=self.verify)
        return self._cache[name]

    def company(self, name: str, company_id: int | None = None) -> DataFrame:
        cid = self.config.company_id if company_id is None else company_id
        return scan_company(self.table(name), cid)


def scan_company(df: DataFrame, company_id: int) -> DataFrame:
    """Rows of one company; a plain comparison, so it reaches the Parquet scan."""
    return df.where(F.col("company_id") == F.lit(company_id))


def ingest_erp_extract(spark: SparkSession, source: str) -> DataFrame:
    """Load every raw table with its declared schema and count rows per company.

    Fails on a missing or mistyped column. Counts every row, repeated ones
    included, so the per-table sum equals the file's row count.
    """
    parts = []
    for name in ERP_SCHEMAS:
        df = read_erp_table(spark, f"{source.rstrip('/')}/{name}.parquet", name, verify=True)
        parts.append(
            df.groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "company_id", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the per-company load counts.
INGEST_ERP_EXTRACT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, company_id, count(*) AS rows FROM {name} GROUP BY company_id"
    for name in ERP_SCHEMAS
)
