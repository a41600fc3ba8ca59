"""Model encoding, a save/load round trip, and the shape of the feature plans."""

import re
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from conftest import sf_dir
from fleetcast.plans import compare, drift, model, wide
from fleetcast.session import checkpointed, configure
from fleetcast.sources.schemas import FLAGS
from fleetcast.sources.tables import Tables


def test_unseen_model_level_encodes_as_zeros(spark):
    rows = [(1, datetime(2029, 1, 1), 1.0, 2, f"model{i}", "none") for i in range(1, 5)]
    fit = spark.createDataFrame(rows, "machineID bigint, datetime timestamp_ntz, x double, age int, model string, comp_to_fail string")
    new = spark.createDataFrame([(2, datetime(2029, 1, 2), 3.0, 4, "model9", "none")], fit.schema)
    out = model.encode_features(new, fit_rows=fit).first()["features"]
    assert out == [3.0, 4.0, 0.0, 0.0, 0.0, 0.0]
    known = model.encode_features(fit).collect()
    assert all(sum(r["features"][2:]) == 1.0 for r in known)


def test_encode_features_width(spark):
    t = Tables(spark, sf_dir("sf0.001"))
    table = wide.wide_labeled_feature_table(t.readings, t.flags)
    levels = table.select("model").distinct().count()
    width = {len(r["features"]) for r in model.encode_features(table).collect()}
    assert width == {26 + levels}


def test_train_save_load_predicts_identically(spark):
    t = Tables(spark, sf_dir("sf0.001"))
    table = wide.wide_labeled_feature_table(t.readings, t.flags).persist()
    split = table.select(model.split_time(table, 0.5)).first()[0]
    m = model.train_classifier(table.where(F.col("datetime") < split), maxIter=3, maxDepth=3)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    model.save_model(spark, m, root, "v1", split)
    reloaded, meta = model.load_model(spark, root, "v1")
    assert meta["split_time"] == split
    assert meta["labels"] == sorted(meta["labels"])
    test = table.where(F.col("datetime") >= split)
    before = {(r[0], r[1]): r[3] for r in model.predict(m, test).collect()}
    after = {(r[0], r[1]): r[3] for r in model.predict(reloaded, test).collect()}
    assert before == after and len(before) == test.count()
    assert set(before.values()) <= set(meta["labels"])
    table.unpersist()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_table_plan_shuffles_each_input_once(spark):
    """The feature rows handed to ``materialize`` shuffle each raw input once on
    (machine, time chunk), plus one narrow pass over the replacement flags for
    the per-chunk totals of the running counts; no Python runs in the plan."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    seen = []
    try:
        t = Tables(spark, sf_dir("sf0.01"))
        final = wide.wide_labeled_feature_table(t.readings, t.flags, materialize=lambda df: seen.append(df) or df)
        plan = _plan(seen[0])
        final_plan = _plan(final)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", aqe)
    raw_shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert len(raw_shuffles) == 3, plan
    assert all("hashpartitioning(machineID" in line and "_chunk" in line for line in raw_shuffles)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    narrow = [line for line in scans if "error1" not in line and "volt" not in line]
    assert len(scans) == 3 and len(narrow) == 1 and "maint_comp1" in narrow[0]
    for p in (plan, final_plan):
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
        # No global window or sort: nothing funnels all rows into one task.
        assert "SinglePartition" not in p


def test_tasks_follow_the_rows(spark):
    """However few shuffle partitions a session has, a task of the feature windows gets a
    bounded part of a large fleet's rows."""
    other = spark.newSession()
    other.conf.set("spark.sql.shuffle.partitions", "2")
    hour = F.timestamp_add("HOUR", F.pmod("id", F.lit(720)).cast("int"), F.lit(datetime(2029, 1, 1)).cast("timestamp_ntz"))
    readings = configure(other).range(720 * 1000).select(  # made up for the test
        hour.alias("datetime"), F.floor(F.col("id") / 720).alias("machineID"),
        *[F.rand(i).alias(s) for i, s in enumerate(("volt", "rotate", "pressure", "vibration"))],
        F.lit("model1").alias("model"), F.lit(3).alias("age"), F.lit(False).alias("anomaly"))
    tasks = wide.hourly_sensor_rows(readings, 720).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) >= 720 * 1000
    assert max(r["count"] for r in tasks) < 300_000


def test_flags_are_spread_before_they_are_counted(spark):
    """A small file of flags can hold more machine-hours than one task can keep, so none
    aggregates them where it reads them."""
    t = Tables(configure(spark), sf_dir())
    failures = spark.createDataFrame([], "label string")
    labelled = spark.createDataFrame([], "comp_to_fail string")
    for counted in (compare.label_count_reconciliation(failures, t.flags, labelled), compare.anomaly_reconciliation(t.readings, t.flags)):
        lines = _plan(counted).splitlines()
        scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "flags.parquet" in line)
        exchange = max(i for i, line in enumerate(lines[:scan]) if "Exchange" in line)
        assert "machineID" in lines[exchange] and "datetime" in lines[exchange]
        assert not any("Aggregate" in line for line in lines[exchange:scan])


def test_ordered_values_of_the_drift_report_follow_the_rows(spark):
    """However few shuffle partitions a session has, a task orders a bounded part of the values."""
    other = spark.newSession()
    other.conf.set("spark.sql.shuffle.partitions", "2")
    hour = F.timestamp_add("HOUR", F.pmod("id", F.lit(1440)).cast("int"), F.lit(datetime(2029, 1, 1)).cast("timestamp_ntz"))
    labelled = configure(other).range(1_200_000).select(  # made up for the test
        F.floor(F.col("id") / 1440).alias("machineID"), hour.alias("datetime"), F.rand(1).alias("voltmean_3h"), F.lit("none").alias("comp_to_fail"))
    kept = []

    def keep(df):
        kept.append(checkpointed(df))
        return kept[-1]

    drift.feature_drift_report(labelled, materialize=keep)
    sizes = [r["count"] for r in kept[0].groupBy("_pid").count().collect()]
    assert sum(sizes) > 1_190_000
    assert max(sizes) < 400_000


def test_tasks_write_shuffled_rows_without_holding_them(spark):
    """Beyond this number of partitions, a task keeps all rows it reads in memory to sort them."""
    most = int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    first = {"datetime": F.lit(datetime(2029, 1, 1)).cast("timestamp_ntz"), "machineID": F.col("id")}
    flags = configure(spark).range(3).select(*[first.get(f.name, F.lit(0).cast(f.dataType)).alias(f.name) for f in FLAGS.fields])
    plan = wide.cumulative_maintenance_counts(flags)._jdf.queryExecution().executedPlan().toString()
    partitions = [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)]
    assert partitions and max(partitions) <= most
