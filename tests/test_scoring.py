"""Scoring queries against each other, streaming scoring against batch
prediction, and held-out recall of the classifier on data with a planted
signal."""

import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark, sf_dir
from fleetcast.plans import model, scoring, wide
from fleetcast.sources.schemas import FLAGS, READINGS
from fleetcast.sources.tables import Tables
from fleetcast.streaming import jobs as streaming


@pytest.fixture(scope="module")
def fitted(spark):
    t = Tables(spark, sf_dir("sf0.001"))
    table = wide.wide_labeled_feature_table(t.readings, t.flags).persist()
    split = table.select(model.split_time(table, 0.5)).first()[0]
    m = model.train_classifier(table.where(F.col("datetime") < split), maxIter=3, maxDepth=3)
    meta = {"split_time": split, "labels": model.label_vocabulary(m), "levels": model.model_levels(m)}
    yield m, meta, table
    table.unpersist()


def test_alert_and_timeline_agree_with_snapshot(spark, fitted):
    m, meta, table = fitted
    instant = table.where(F.col("datetime") >= meta["split_time"]).select(F.max("datetime")).first()[0]
    instant = instant - timedelta(days=2)
    snap = {r["machineID"]: r["predicted"] for r in scoring.fleet_snapshot(m, table, instant).collect()}
    assert snap, "instant must have rows"
    assert set(snap.values()) <= set(meta["labels"])
    for machine, predicted in snap.items():
        alert = scoring.machine_alert(spark, m, table, machine, instant).collect()
        assert len(alert) == 1 and alert[0]["predicted"] == predicted
        assert alert[0]["alert"] == (predicted != "none")
        if predicted != "none":
            assert alert[0]["component"] == int(predicted[-1])
    machine = next(iter(snap))
    timeline = scoring.prediction_timeline(spark, m, table, machine, instant).collect()
    assert [r["offset_days"] for r in timeline] == list(range(-5, 6))
    for r in timeline:
        if r["predicted"] is not None:
            day = {x["machineID"]: x["predicted"] for x in scoring.fleet_snapshot(m, table, r["datetime"]).collect()}
            assert day[machine] == r["predicted"]
        assert r["day"] == r["datetime"].strftime("%Y-%m-%d")


def test_absent_machine_or_instant_gives_null(spark, fitted):
    m, meta, table = fitted
    missing = scoring.machine_alert(spark, m, table, -1, datetime(2029, 1, 5, 9)).collect()
    assert len(missing) == 1 and missing[0]["predicted"] is None and missing[0]["alert"] is None
    off_grid = scoring.fleet_snapshot(m, table, datetime(2029, 1, 5, 10)).count()
    assert off_grid == 0


def test_prediction_does_not_depend_on_other_machines(spark, fitted):
    m, meta, table = fitted
    one = table.select("machineID").first()[0]
    alone = rows_of_spark(model.predict(m, table.where(F.col("machineID") == one)))
    together = rows_of_spark(model.predict(m, table).where(F.col("machineID") == one))
    assert alone == together


def test_stream_fleet_scoring_equals_batch_predictions(spark, fitted):
    m, meta, table = fitted
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = streaming.stream_fleet_scoring(spark, sf_dir("sf0.001"), out, m)
    batch = model.predict(m, table).select("machineID", "datetime", "predicted")
    assert rows_of_spark(streamed) == rows_of_spark(batch)


def _planted(spark, machines=12, days=40, seed=3):
    """Made-up fleet for the test: noise around fixed levels, failures of
    component i every ~9 days on the 3-hour grid, and sensor i raised for the
    48 hours before each failure of component i."""
    rng = random.Random(seed)
    start = datetime(2029, 1, 1)
    readings, flags = [], []
    for m in range(1, machines + 1):
        fails = {}
        t = start + timedelta(days=3 + rng.randint(0, 4))
        while t < start + timedelta(days=days):
            fails[t.replace(hour=6)] = rng.randint(1, 4)
            t += timedelta(days=7 + rng.randint(0, 5))
        for h in range(days * 24):
            ts = start + timedelta(hours=h)
            coming = [c for f, c in fails.items() if timedelta(0) < f - ts <= timedelta(hours=48)]
            vals = [rng.gauss(100, 3) for _ in range(4)]
            for c in coming:
                vals[c - 1] += 25
            readings.append((ts, m, *vals, f"model{1 + m % 4}", 5 + m % 7, False))
            comp = fails.get(ts)
            fc = [1 if comp == i else 0 for i in range(1, 5)]
            flags.append((ts, m, 0, 0, 0, 0, 0, *fc, *fc, comp is not None))
    return spark.createDataFrame(readings, READINGS), spark.createDataFrame(flags, FLAGS)


def test_planted_signal_is_learned(spark):
    readings, flags = _planted(spark)
    table = wide.wide_labeled_feature_table(readings, flags).persist()
    split = table.select(model.split_time(table, 0.5)).first()[0]
    m = model.train_classifier(table.where(F.col("datetime") < split), maxIter=10, maxDepth=4)
    test = model.predict(m, table.where(F.col("datetime") >= split))
    per = {
        r["comp_to_fail"]: r["recall"]
        for r in test.groupBy("comp_to_fail").agg(
            F.avg((F.col("predicted") == F.col("comp_to_fail")).cast("double")).alias("recall")
        ).collect()
    }
    failure_classes = [c for c in per if c != "none"]
    assert failure_classes
    assert all(per[c] > 0.3 for c in failure_classes), per
    table.unpersist()


def test_stream_fleet_scoring_time_ordered(spark, fitted):
    import glob
    import os
    import shutil

    m, meta, _ = fitted
    base = sf_dir("sf0.01")
    t = Tables(spark, base)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    span = t.readings.agg(F.min("datetime").alias("a"), F.max("datetime").alias("b")).first()
    cut = span["a"] + (span["b"] - span["a"]) / 2
    for name in ("readings", "flags"):
        df = getattr(t, name)
        target = os.path.join(folder, f"{name}.parquet")
        os.makedirs(target)
        scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for i, part in enumerate([df.where(F.col("datetime") < cut), df.where(F.col("datetime") >= cut)]):
            out = os.path.join(scratch, str(i))
            part.coalesce(1).write.parquet(out)
            (f,) = glob.glob(os.path.join(out, "part-*.parquet"))
            shutil.move(f, os.path.join(target, f"part-{i}.parquet"))
    streamed = streaming.stream_fleet_scoring(spark, folder, tempfile.mkdtemp(prefix="run-", dir="/tmp"), m, max_files=1)
    batch = model.predict(m, wide.wide_labeled_feature_table(t.readings, t.flags)).select("machineID", "datetime", "predicted")
    assert rows_of_spark(streamed) == rows_of_spark(batch)
