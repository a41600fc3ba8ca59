"""Readers: declared schemas are enforced, and CSV and Feather copies of a
table read back equal to the Parquet original."""

import os
import tempfile

import pyarrow.feather as feather
import pyarrow.parquet as pq
import pytest

from conftest import rows_of_spark, sf_dir
from fleetcast.sources.feather import _files, register
from fleetcast.sources.tables import SchemaMismatch, check_schema, read_table
from fleetcast.sources.schemas import READINGS


def test_missing_or_mistyped_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "machineID bigint, model string")
    with pytest.raises(SchemaMismatch, match="missing column"):
        check_schema(df, READINGS, "readings")
    wrong = spark.createDataFrame([("1",)], "machineID string")
    with pytest.raises(SchemaMismatch, match="machineID is string"):
        check_schema(wrong, READINGS.__class__([READINGS["machineID"]]), "readings")


def test_csv_log_reads_like_parquet(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = sf_dir("sf0.001")
    pq.read_table(os.path.join(src, "errors.parquet")).to_pandas().to_csv(os.path.join(folder, "errors.csv"), index=False)
    got = read_table(spark, folder, "errors")
    want = read_table(spark, src, "errors")
    assert rows_of_spark(got) == rows_of_spark(want)


@pytest.mark.parametrize("split", ["files", "batches"])
def test_feather_reads_like_parquet(spark, split):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = sf_dir("sf0.001")
    table = pq.read_table(os.path.join(src, "readings.parquet"))
    feather.write_feather(table, os.path.join(folder, "readings.feather"), chunksize=500)
    register(spark)
    df = spark.read.format("feather").option("split", split).load(os.path.join(folder, "readings.feather"))
    if split == "batches":
        assert df.rdd.getNumPartitions() > 1
    assert rows_of_spark(df.select(*READINGS.fieldNames())) == rows_of_spark(read_table(spark, src, "readings"))
    assert rows_of_spark(read_table(spark, folder, "readings")) == rows_of_spark(read_table(spark, src, "readings"))


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_feather_written_by_spark_reads_back(spark, scheme):
    folder = f"{scheme}{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/readings.feather"
    register(spark)
    want = read_table(spark, sf_dir("sf0.001"), "readings")
    want.repartition(3).write.format("feather").mode("append").save(folder)
    assert len(_files(folder)) == 3
    assert rows_of_spark(spark.read.format("feather").load(folder)) == rows_of_spark(want)
    want.limit(0).write.format("feather").mode("append").save(folder)
    assert spark.read.format("feather").load(folder).count() == want.count()


def test_feather_filters_skip_record_batches(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    register(spark)
    kept = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    rows = spark.range(1000).selectExpr(
        "id", "timestamp_ntz'2024-01-01' + make_dt_interval(0, CAST(id AS int)) AS at",
        "CASE WHEN id = 5 THEN double('NaN') WHEN id >= 900 THEN NULL ELSE id / 2 END AS x", "string(id) AS name").coalesce(1)
    rows.write.format("feather").mode("append").save(folder)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", kept)
    assert feather.read_table(_files(folder)[0]).num_rows == 1000
    for condition, most in [
        ("at >= timestamp_ntz'2024-02-05 00:00:00'", 2), ("id = 250", 1), ("id IN (120, 350)", 3), ("id < 0", 1),
        ("id > 150 AND id <= 250", 2), ("x > 440", 3), ("x = double('NaN')", 11), ("name = '7'", 11), ("x IS NULL", 11), ("NOT id = 3", 11),
    ]:
        want = sorted(r["id"] for r in rows.where(condition).collect())
        for split in ("files", "batches"):
            found = spark.read.format("feather").option("split", split).load(folder).where(condition)
            assert sorted(r["id"] for r in found.collect()) == want, condition
        assert found.rdd.getNumPartitions() <= most, condition


def test_failed_feather_write_leaves_nothing(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    register(spark)
    with pytest.raises(Exception, match="stopped"):
        spark.range(100, numPartitions=4).selectExpr("IF(id = 99, raise_error('stopped'), id) AS id") \
            .selectExpr("CAST(id AS long) AS id").write.format("feather").mode("append").save(folder)
    assert os.listdir(folder) == []
    with pytest.raises(Exception, match="only added"):
        spark.range(1).write.format("feather").mode("overwrite").save(folder)
