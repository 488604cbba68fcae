import pytest

from oracle import assert_same_rows, data_dir
from qualimetry.sources import erp


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_counts(spark, scale):
    assert_same_rows(erp.ingest_erp_extract(spark, data_dir(scale)), erp.INGEST_ERP_EXTRACT_SQL, data_dir(scale))


def test_ingest_rejects_mistyped_column(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x", "y")], "segment_id string, company_id string, segment string")
    bad.write.parquet(str(tmp_path / "segment_types.parquet"))
    with pytest.raises(erp.SchemaMismatch):
        erp.read_erp_table(spark, str(tmp_path / "segment_types.parquet"), "segment_types")


def test_ingest_rejects_missing_column(spark, tmp_path):
    bad = spark.createDataFrame([(1, 1)], "segment_id bigint, company_id int")
    bad.write.parquet(str(tmp_path / "segment_types.parquet"))
    with pytest.raises(erp.SchemaMismatch, match="missing column segment"):
        erp.read_erp_table(spark, str(tmp_path / "segment_types.parquet"), "segment_types")


def test_ingest_rejects_a_single_file_without_a_column(spark, tmp_path):
    folder = str(tmp_path / "segments of May.parquet")
    spark.createDataFrame([(1, 1, "A")], erp.ERP_SCHEMAS["segment_types"]).write.parquet(folder)
    assert erp.read_erp_table(spark, folder, "segment_types").count() == 1
    spark.createDataFrame([(2, 1)], "segment_id bigint, company_id int").write.mode("append").parquet(folder)
    with pytest.raises(erp.SchemaMismatch, match="missing column segment"):
        erp.read_erp_table(spark, folder, "segment_types")
