"""Inputs by name and on any storage; stored results follow them; the training jobs."""

import tempfile

import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from fleetcast import jobs
from fleetcast.plans.analytics import approx_sensor_percentiles
from fleetcast.sources.tables import SchemaMismatch, read_table


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-")


def test_csv_columns_are_taken_by_name(spark, folder):
    table = spark.read.parquet(f"{sf_dir()}/telemetry.parquet").limit(200)
    order = ["machineID", "vibration", "rotate", "volt", "pressure", "datetime"]
    table.select(*order).write.option("header", True).csv(f"{folder}/telemetry.csv")
    for base in (folder, f"file://{folder}"):
        got = read_table(spark, base, "telemetry")
        assert sorted(map(str, got.collect())) == sorted(map(str, read_table(spark, sf_dir(), "telemetry").limit(200).collect()))


def test_csv_without_a_declared_column_fails(spark, folder):
    spark.read.parquet(f"{sf_dir()}/errors.parquet").select("machineID", "datetime").write.option("header", True).csv(f"{folder}/errors.csv")
    with pytest.raises(SchemaMismatch, match="errorID"):
        read_table(spark, folder, "errors")


def test_scoring_follows_changed_inputs(spark, folder):
    for name in ("readings", "flags"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = jobs.scoring_table(spark, folder)
    rows, machines = before.count(), [r[0] for r in before.select("machineID").distinct().collect()]
    spark.read.parquet(f"{sf_dir('sf0.001')}/readings.parquet").where(F.col("machineID") == machines[0]) \
        .write.mode("overwrite").parquet(f"{folder}/readings.parquet")
    after = jobs.scoring_table(spark, folder)
    assert [r[0] for r in after.select("machineID").distinct().collect()] == machines[:1]
    assert before.count() == rows > after.count()


def test_percentiles_of_a_sensor_without_values(spark):
    hourly = spark.createDataFrame([(1, None, 2.0, 3.0, 4.0)], "machineID long, volt double, rotate double, pressure double, vibration double")
    machines = spark.createDataFrame([(1, "model1", 3)], "machineID long, model string, age int")
    got = approx_sensor_percentiles(hourly, machines).collect()
    assert len(got) == 20
    assert all((r.n, r.value) == (0, None) for r in got if r.sensor == "volt")
    assert {r.sensor: r.value for r in got if r.n} == {"rotate": 2.0, "pressure": 3.0, "vibration": 4.0}


def test_training_jobs(spark):
    base = sf_dir("sf0.001")
    metrics, table = jobs.train_and_evaluate(spark, base).first(), jobs.scoring_table(spark, base)
    assert metrics.n_train + metrics.n_test == table.count()
    assert metrics.recall == pytest.approx(metrics.accuracy)
    predicted = jobs.predict_labels(spark, base)
    labels = {r[0] for r in table.select("comp_to_fail").distinct().collect()}
    assert predicted.count() == table.count()
    assert {r[0] for r in predicted.select("predicted").distinct().collect()} <= labels
    assert jobs.model_save_load_roundtrip(spark, base).where("predicted_before != predicted_after").count() == 0
    assert jobs.train_classifier(spark, base).count() > 0


def test_train_share_and_tree_settings(spark):
    base = sf_dir("sf0.001")
    less, more = (jobs.train_and_evaluate(spark, base, ratio=r, maxIter=1, maxDepth=2).first() for r in (0.3, 0.7))
    assert less.split_time < more.split_time and less.n_train < more.n_train
    assert less.n_train + less.n_test == more.n_train + more.n_test
    usual = jobs.input_version(spark, base)
    assert jobs._model_version(spark, base, "wide", {"ratio": 0.5}) == usual
    assert jobs._model_version(spark, base, "wide", {"ratio": 0.3}) != usual
