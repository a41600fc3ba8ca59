"""Stored versions stay readable, models bring their own feature stages and evaluations,
and jobs take their settings from the command line."""

import tempfile
from datetime import datetime

import pytest
from conftest import rows_of_spark, sf_dir
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fleetcast import jobs
from fleetcast.__main__ import settings_of
from fleetcast.operators.stages import TableFunction
from fleetcast.plans import model
from fleetcast.plans.compare import table_changes
from fleetcast.sources.versions import Versions

SMALL = {"maxIter": 3, "maxDepth": 3}


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_table_that_is_built_again_leaves_earlier_results_readable(spark):
    base = sf_dir("sf0.001")
    first, looked_up = jobs.wide_labeled_feature_table(spark, base), jobs.scoring_table(spark, base)
    second = jobs.wide_labeled_feature_table(spark, base)
    assert set(first.inputFiles()).isdisjoint(second.inputFiles())
    assert rows_of_spark(first) == rows_of_spark(looked_up) == rows_of_spark(second)
    assert jobs.scoring_table(spark, base).inputFiles() == second.inputFiles()


def test_only_complete_versions_are_read(spark):
    versions = Versions(spark, new_folder())
    assert versions.current() is None
    spark.range(3).write.parquet(done := versions.new())
    versions.publish(done)
    spark.range(5).write.parquet(versions.new())  # its writer stopped before the end
    assert versions.current() == done and versions.all() == [done]


def rows_and_labels(spark):
    table = jobs.scoring_table(spark, sf_dir("sf0.001"))
    return table, table.select(model.split_time(table, 0.5)).first()[0]


def test_a_save_that_stops_half_way_leaves_the_model_as_it_was(spark):
    table, split = rows_and_labels(spark)
    m, root = model.train_classifier(table, **SMALL), new_folder()
    model.save_model(spark, m, root, "v", split)
    before = rows_of_spark(model.predict(model.load_model(spark, root, "v")[0], table))
    with pytest.raises(Exception, match="missing"):
        model.save_model(spark, m, root, "v", datetime(2000, 1, 1), {"metrics": table.select(F.raise_error(F.lit("missing")).alias("x"))})
    again, meta = model.load_model(spark, root, "v")
    assert meta["split_time"] == split and rows_of_spark(model.predict(again, table)) == before


def test_a_function_stage_is_saved_with_its_pipeline(spark):
    factor = 3
    path = new_folder() + "/p"
    PipelineModel([TableFunction(lambda df: df.withColumn("y", F.col("id") * factor), "triple")]).write().save(path)
    factor = 4
    (stage,) = PipelineModel.load(path).stages
    assert stage.name == "triple" and [r.y for r in stage.transform(spark.range(3)).collect()] == [0, 3, 6]


def test_own_evaluations_are_kept_with_the_model(spark):
    base = sf_dir("sf0.001")
    table, split = rows_and_labels(spark)

    def rows(scored):
        return {"n": scored.count(), "volts": scored.agg(F.count_if(F.col("voltmean_3h") > 0)).first()[0], "nothing": None}

    report = jobs.own_evaluation_report(spark, base, {"mine": rows}, version="measured", **SMALL)
    n = float(table.where(F.col("datetime") >= F.lit(split)).count())
    assert {tuple(r) for r in report.collect()} == {("mine", "n", n), ("mine", "volts", n), ("mine", "nothing", None)}


def test_changes_between_two_tables(spark):
    t = datetime(2029, 1, 1)
    schema = "machineID long, datetime timestamp_ntz, x double, comp_to_fail string"
    old = spark.createDataFrame([(1, t, 1.0, "none"), (2, t, 1.0, "none"), (3, t, None, "none"), (4, t, 5e9, "a"), (5, t, None, "a")], schema)
    new = spark.createDataFrame([(1, t, 1.0 + 1e-9, "none"), (2, t, 1.1, "b"), (3, t, None, "none"), (4, t, 5e9 + 1, "a"), (5, t, 0.0, "a"), (6, t, 0.0, "c")], schema)
    want = [(2, t, "changed", "none", "b"), (5, t, "changed", "a", "a"), (6, t, "added", None, "c")]
    assert rows_of_spark(table_changes(old, new)) == want
    assert rows_of_spark(table_changes(new, old)) == [(2, t, "changed", "b", "none"), (5, t, "changed", "a", "a"), (6, t, "removed", "c", None)]
    assert table_changes(new, new).count() == 0


def test_settings_from_the_command_line():
    got = settings_of(jobs.own_stage_forecast, ["ratio=0.4", "machine=7", "instant=2029-03-01 09:00:00", "maxIter=5"])
    assert got == {"ratio": 0.4, "machine": 7, "instant": "2029-03-01 09:00:00", "maxIter": 5}
    for wrong in ("hour=3", "instant"):
        with pytest.raises(SystemExit):
            settings_of(jobs.fleet_snapshot, [wrong])
