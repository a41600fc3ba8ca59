"""Streaming jobs fed in several batches, with a stop and a restart between
them, must end equal to the batch queries over the whole tables."""

import glob
import os
import shutil
import tempfile
from datetime import datetime, timedelta
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conftest import rows_of_spark, sf_dir
from fleetcast.plans import logs, wide
from fleetcast.session import checkpointed, configure
from fleetcast.sources.tables import Tables
from fleetcast.streaming import jobs as s

SMALL = "sf0.001"


def _split_into_files(df, folder, name, n, seed=11):
    """Write ``df`` as ``n`` files of a random split, so late rows of any hour
    can arrive in any batch."""
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, part in enumerate(df.randomSplit([1.0] * n, seed=seed)):
        out = os.path.join(scratch, str(i))
        part.coalesce(1).write.parquet(out)
        (f,) = glob.glob(os.path.join(out, "part-*.parquet"))
        shutil.move(f, os.path.join(target, f"part-{i}.parquet"))
    return sorted(glob.glob(os.path.join(target, "part-*.parquet")))


@pytest.fixture(scope="module")
def staged(spark):
    """Tables split into three files each; the last file of each table is held
    back so a second run (a restart) can pick it up."""
    base = sf_dir(SMALL)
    t = Tables(spark, base)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    held = os.path.join(folder, "_held")
    os.makedirs(held)
    for name in ("telemetry", "errors", "readings", "flags"):
        files = _split_into_files(getattr(t, name), folder, name, 3)
        shutil.move(files[-1], os.path.join(held, f"{name}-last.parquet"))
    shutil.copy(os.path.join(base, "machines.parquet"), os.path.join(folder, "machines.parquet"))
    return folder, held


def _release(folder, held):
    for f in glob.glob(os.path.join(held, "*-last.parquet")):
        name = os.path.basename(f).split("-")[0]
        dest = os.path.join(folder, f"{name}.parquet", "part-9.parquet")
        if not os.path.exists(dest):
            shutil.copy(f, dest)


def _run_twice(spark, staged, job):
    folder, held = staged
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job(spark, folder, out, max_files=1).count()
    _release(folder, held)
    return job(spark, folder, out, max_files=1)


def test_stream_bucket_features(spark, staged):
    got = _run_twice(spark, staged, s.stream_bucket_features)
    want = wide.sensor_bucket_features(Tables(spark, sf_dir(SMALL)).readings)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_stream_rolling_sensor_features(spark, staged):
    got = _run_twice(spark, staged, s.stream_rolling_sensor_features)
    want = wide.sensor_rolling_features(Tables(spark, sf_dir(SMALL)).readings)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_stream_failure_labels(spark, staged):
    got = _run_twice(spark, staged, s.stream_failure_labels)
    t = Tables(spark, sf_dir(SMALL))
    assert rows_of_spark(got) == rows_of_spark(wide.failure_labels(t.readings, t.flags))


def test_stream_rolling_error_counts(spark, staged):
    got = _run_twice(spark, staged, s.stream_rolling_error_counts)
    t = Tables(spark, sf_dir(SMALL))
    want = logs.error_counts_from_log(t.errors, t.telemetry)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_stream_telemetry_ingest(spark, staged):
    got = _run_twice(spark, staged, s.stream_telemetry_ingest)
    t = Tables(spark, sf_dir(SMALL))
    known = t.machines.select("machineID")
    want = logs.hourly_readings(t.telemetry.join(known, "machineID", "left_semi"))
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_stream_anomaly_hours_one_row_per_hour(spark, staged):
    got = _run_twice(spark, staged, s.stream_anomaly_hours)
    flags = Tables(spark, sf_dir(SMALL)).flags
    marks = [f"error{i}" for i in range(1, 6)] + [f"failure_comp{i}" for i in range(1, 5)]
    hot = flags.where(" OR ".join(f"{c} >= 1" for c in marks)).select("machineID", "datetime").distinct()
    assert got.count() == got.select("machineID", "datetime").distinct().count() == hot.count()


def test_feature_table_upsert_equals_full_build(spark):
    base = sf_dir(SMALL)
    t = Tables(spark, base)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = s.feature_table_upsert(spark, base, out)
    want = wide.wide_labeled_feature_table(t.readings, t.flags)
    assert rows_of_spark(got) == rows_of_spark(want)
    again = s.feature_table_upsert(spark, base, out)
    assert rows_of_spark(again) == rows_of_spark(want)


@pytest.fixture(scope="module")
def time_ordered(spark):
    """sf0.01 readings and flags cut into three consecutive time slices, one
    file each, so later batches bring failures that relabel earlier rows."""
    base = sf_dir("sf0.01")
    t = Tables(spark, base)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    span = t.readings.agg(F.min("datetime").alias("a"), F.max("datetime").alias("b")).first()
    third = (span["b"] - span["a"]) / 3
    cuts = [span["a"] + third, span["a"] + 2 * third]
    for name in ("readings", "flags"):
        df = getattr(t, name)
        target = os.path.join(folder, f"{name}.parquet")
        os.makedirs(target)
        parts = [df.where(F.col("datetime") < cuts[0]),
                 df.where((F.col("datetime") >= cuts[0]) & (F.col("datetime") < cuts[1])),
                 df.where(F.col("datetime") >= cuts[1])]
        scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for i, part in enumerate(parts):
            out = os.path.join(scratch, str(i))
            part.coalesce(1).write.parquet(out)
            (f,) = glob.glob(os.path.join(out, "part-*.parquet"))
            shutil.move(f, os.path.join(target, f"part-{i}.parquet"))
    return folder


def test_stream_failure_labels_time_ordered(spark, time_ordered):
    got = s.stream_failure_labels(spark, time_ordered, tempfile.mkdtemp(prefix="run-", dir="/tmp"), max_files=1)
    t = Tables(spark, sf_dir("sf0.01"))
    want = wide.failure_labels(t.readings, t.flags)
    assert want.where("comp_to_fail <> 'none'").count() > 0
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_ingest_reasons_match_batch_ingest(spark, staged):
    from fleetcast.operators.events import classify_rows, reason_counts

    folder, held = staged
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s.stream_telemetry_ingest(spark, folder, out, max_files=1).count()
    _release(folder, held)
    s.stream_telemetry_ingest(spark, folder, out, max_files=1).count()
    streamed = {
        r["reason"]: r["n"]
        for r in spark.read.parquet(f"{out}/quarantine").groupBy("reason").agg(F.sum("n_rows").alias("n")).collect()
    }
    streamed["valid"] = spark.read.parquet(f"{out}/arrived").count()
    t = Tables(spark, sf_dir(SMALL))
    batch = {r["reason"]: r["n_rows"] for r in reason_counts(classify_rows(t.telemetry, t.machines, None)).collect()}
    assert streamed == batch


def test_a_file_that_is_delivered_twice_adds_no_rows(spark, staged):
    folder, _ = staged
    again = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(folder, "machines.parquet"), os.path.join(again, "machines.parquet"))
    os.makedirs(os.path.join(again, "telemetry.parquet"))
    source = sorted(glob.glob(os.path.join(folder, "telemetry.parquet", "part-*.parquet")))[0]
    out, stored = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    for name in ("part-a.parquet", "part-b.parquet"):
        shutil.copy(source, os.path.join(again, "telemetry.parquet", name))
        hours = rows_of_spark(s.stream_telemetry_ingest(spark, again, out))
        stored.append((spark.read.parquet(f"{out}/arrived").count(), hours))
    assert stored[0] == stored[1] and stored[0][0] > 0


def test_replacement_totals_need_no_earlier_flags(spark):
    """Replacements every 100 hours of a year, in two batches and a late one. Made-up times."""
    start = datetime(2029, 1, 1)
    columns = "machineID bigint, datetime timestamp_ntz, maint_comp1 int, maint_comp2 int, maint_comp3 int, maint_comp4 int"

    def hours(numbers, flag=None):
        return spark.createDataFrame([(1, start + timedelta(hours=h), int(h % 100 == 0) if flag is None else flag, 0, 0, 1) for h in numbers], columns)

    totals = s.ReplacementTotals(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/totals")
    batches = [hours(range(4000)), hours(range(4000, 8760)), hours([200], 0)]
    for n, batch in enumerate(batches):
        totals.update(n, batch, reduce(DataFrame.unionByName, batches[:n + 1]))
    cut = spark.createDataFrame([(1, start + timedelta(hours=8001))], "machineID bigint, _cut timestamp_ntz")
    last_month = hours(range(7200, 8760))
    (row,) = totals.before(cut, last_month).collect()
    assert (row["_off_maint_comp1"], row["_off_maint_comp2"], row["_off_maint_comp4"]) == (80.5, 0, 8001)


def test_feature_rows_are_those_of_the_labelled_table(spark):
    t = Tables(spark, sf_dir(SMALL))
    labelled = wide.wide_labeled_feature_table(t.readings, t.flags, materialize=checkpointed).drop(wide.LABEL)
    assert rows_of_spark(wide.wide_feature_rows(t.readings, t.flags)) == rows_of_spark(labelled)


def test_rows_kept_in_memory_have_few_partitions(spark):
    """Later steps over them run one task for each."""
    other = configure(spark.newSession())
    kept = other.range(1000).groupBy("id").count().persist()
    assert kept.count() == 1000
    assert kept.rdd.getNumPartitions() <= 4
    kept.unpersist()
