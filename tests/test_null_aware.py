"""SQL NOT IN semantics of the returned-invoice filter, on small made-up lists."""

from qualimetry.operators.lookups import null_aware_not_in


def _run(spark, rows, refs):
    df = spark.createDataFrame([(r,) for r in rows], "invoice_no bigint")
    values = spark.createDataFrame([(r,) for r in refs], "referenced_invoice_no bigint")
    return sorted((r.invoice_no for r in null_aware_not_in(df, "invoice_no", values, "referenced_invoice_no").collect()),
                  key=lambda x: (x is not None, x))


def test_plain_list_removes_members(spark):
    assert _run(spark, [1, 2, 3, None], [2]) == [1, 3]


def test_null_in_list_rejects_everything(spark):
    assert _run(spark, [1, 2, 3, None], [2, None]) == []


def test_null_number_passes_only_an_empty_list(spark):
    assert _run(spark, [1, None], []) == [None, 1]
