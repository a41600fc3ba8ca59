"""Hand-worked cases for bucket alignment, rolling warm-up, label reach, label
choice, days since replacement, strict time parsing, the split and metrics."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetcast.functions.columns import bucket_end, is_valid_time_text
from fleetcast.plans import logs, metrics, model, wide
from fleetcast.sources.schemas import FLAGS, READINGS

START = datetime(2015, 1, 1, 6)


def readings_rows(spark, values, machine=1, model_name="model3", age=5):
    rows = [
        (START + timedelta(hours=h), machine, float(v), float(v), float(v), float(v), model_name, age, False)
        for h, v in values
    ]
    return spark.createDataFrame(rows, READINGS)


def flags_rows(spark, hours, errors1=(), maint1=(), fail=None, machine=1):
    fail = fail or {}
    rows = []
    for h in hours:
        fc = [1 if fail.get(h) == i else 0 for i in range(1, 5)]
        rows.append(
            (START + timedelta(hours=h), machine, 1 if h in errors1 else 0, 0, 0, 0, 0,
             1 if h in maint1 else 0, 0, 0, 0, *fc, any(fc))
        )
    return spark.createDataFrame(rows, FLAGS)


def test_bucket_end_alignment(spark):
    df = spark.createDataFrame([(datetime(2029, 1, 1, 9),), (datetime(2029, 1, 1, 8, 59, 59),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(bucket_end("t")).collect()]
    assert got == [datetime(2029, 1, 1, 12), datetime(2029, 1, 1, 9)]


def test_ramp_features(spark):
    hours = range(33)
    r = readings_rows(spark, [(h, h) for h in hours])
    f = flags_rows(spark, hours, errors1={0, 23, 24}, maint1={1, 24})
    table = {row["datetime"]: row for row in wide.wide_labeled_feature_table(r, f).collect()}
    assert sorted(table) == [datetime(2015, 1, 2, 6), datetime(2015, 1, 2, 9), datetime(2015, 1, 2, 12)]
    first = table[datetime(2015, 1, 2, 6)]
    assert first["voltmean_3h"] == pytest.approx(22) and first["voltsd_3h"] == pytest.approx(1)
    assert first["voltmean_24h"] == pytest.approx(11.5) and first["voltsd_24h"] == pytest.approx(7.071068, abs=1e-6)
    assert first["error1count"] == 2 and first["maint_comp1_count"] == 1
    second = table[datetime(2015, 1, 2, 9)]
    assert second["voltmean_24h"] == pytest.approx(12.5) and second["maint_comp1_count"] == 2
    assert table[datetime(2015, 1, 2, 12)]["voltmean_24h"] == pytest.approx(15.5)
    assert first["model"] == "model3" and first["comp_to_fail"] == "none"


def test_early_buckets_and_single_reading(spark):
    r = readings_rows(spark, [(h, h) for h in range(33)])
    rows = {row["datetime"]: row for row in wide.sensor_bucket_features(r).collect()}
    assert rows[datetime(2015, 1, 1, 9)]["voltmean_3h"] == pytest.approx(1)
    one = readings_rows(spark, [(0, 5.0)])
    only = one.transform(wide.sensor_bucket_features).collect()
    assert len(only) == 1 and only[0]["voltsd_3h"] is None and only[0]["voltmean_3h"] == 5.0


def test_duplicates_average_and_identical_rows_count_once(spark):
    t = START
    rows = [(t, 1, 10.0, 10.0, 10.0, 10.0, "m", 1, False), (t, 1, 20.0, 20.0, 20.0, 20.0, "m", 1, False),
            (t, 1, 20.0, 20.0, 20.0, 20.0, "m", 1, False), (t + timedelta(hours=1), 1, 30.0, 30.0, 30.0, 30.0, "m", 1, False)]
    out = wide.sensor_bucket_features(spark.createDataFrame(rows, READINGS)).collect()
    assert out[0]["voltmean_3h"] == pytest.approx(22.5)


def test_gap_blanks_rolling_windows(spark):
    # Hour 30 is missing: every 24-hour window holding it (hours 30..53) is NULL.
    r = readings_rows(spark, [(h, h) for h in range(60) if h != 30])
    rows = {row["datetime"] for row in wide.sensor_rolling_features(r).collect()}
    for k in range(1, 22):
        t_end = START + timedelta(hours=3 * k)
        first = 3 * k - 3
        if 30 <= first and first + 2 <= 53:
            assert t_end not in rows
        if 23 <= first + 2 < 30 or 54 <= first + 2 <= 59:
            assert t_end in rows


def test_label_reach_and_nearest_failure(spark):
    times = [START + timedelta(hours=3 * i) for i in range(16)]
    cand = spark.createDataFrame(
        [(1, t, "failure_comp2" if i == 10 else "failure_comp4" if i == 13 else None) for i, t in enumerate(times)],
        "machineID bigint, datetime timestamp_ntz, failure_at string",
    )
    got = {r["datetime"]: r["comp_to_fail"] for r in wide.label_rows(cand, "failure_at").collect()}
    want = ["none"] * 3 + ["failure_comp2"] * 8 + ["failure_comp4"] * 3 + ["none"] * 2
    assert [got[t] for t in times] == want


def test_failure_choice_lowest_component_and_bare_flag(spark):
    hours = range(3)
    f = flags_rows(spark, hours, fail={1: 4})
    f = f.union(flags_rows(spark, [1], fail={1: 2}))
    bare = spark.createDataFrame([(START + timedelta(hours=2), 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, True)], FLAGS)
    got = {r["datetime"]: r["comp_to_fail"] for r in wide.failure_hours(wide.hourly_flag_rows(f.union(bare))).collect()}
    assert got == {START + timedelta(hours=1): "failure_comp2", START + timedelta(hours=2): "failure_comp1"}


def test_off_grid_failure_labels_nothing(spark):
    hours = range(60)
    r = readings_rows(spark, [(h, h) for h in hours])
    f = flags_rows(spark, hours, fail={41: 3})
    labels = {r["comp_to_fail"] for r in wide.failure_labels(r, f).collect()}
    assert labels == {"none"}


def test_days_since_replacement(spark):
    hours = spark.createDataFrame(
        [(1, datetime(2015, 1, 1) + timedelta(hours=h)) for h in range(24)], "machineID bigint, datetime timestamp_ntz"
    )
    repl = spark.createDataFrame(
        [(1, datetime(2014, 12, 30, 6), "comp1"), (1, datetime(2015, 1, 1, 12), "comp1")],
        "machineID bigint, datetime timestamp_ntz, label string",
    )
    got = {r["datetime"].hour: r["comp1"] for r in logs.days_since_replacement_on_hours(hours, repl).collect()}
    assert 0 not in got
    assert got[9] == pytest.approx(2.125) and got[12] == 0 and got[15] == pytest.approx(0.125)


@pytest.mark.parametrize(
    "text,ok",
    [("2029-01-01 00:00:00", True), ("2029-02-30 00:00:00", False), ("2029-01-01 24:00:00", False),
     (" 2029-01-01 00:00:00", False), ("2029-01-01T00:00:00", False), ("NaT", False), ("", False), (None, False)],
)
def test_strict_time_text(spark, text, ok):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(is_valid_time_text("s")).first()[0] is ok


def test_split_uses_sorted_distinct_times(spark):
    times = [datetime(2029, 1, 1) + timedelta(hours=3 * i) for i in (7, 2, 9, 0, 4, 1, 8, 3, 6, 5)]
    df = spark.createDataFrame([(1, t) for t in times] + [(2, times[0])], "machineID bigint, datetime timestamp_ntz")
    parts = {(r[0], r[1]): r[2] for r in model.chronological_split(df, 0.3).collect()}
    train = sorted(t for (m, t), p in parts.items() if p == "train" and m == 1)
    assert train == sorted(times)[:3]


def test_metrics_worked_example(spark):
    pairs = [("a", "a"), ("a", "c"), ("b", "c"), ("c", "c"), ("c", "c"), ("c", "a")]
    df = spark.createDataFrame(pairs, "actual string, predicted string")
    conf = metrics.confusion_counts(df)
    assert conf.count() == 9 and conf.agg(F.sum("n")).first()[0] == 6
    m = metrics.metrics_from_confusion(conf).first()
    assert m["accuracy"] == pytest.approx(0.5) and m["recall"] == pytest.approx(0.5)
    assert m["precision"] == pytest.approx(5 / 12) and m["f1"] == pytest.approx(5 / 11)


def test_metrics_empty_are_null(spark):
    df = spark.createDataFrame([], "actual string, predicted string")
    m = metrics.metrics_from_confusion(metrics.confusion_counts(df)).first()
    assert m["n"] == 0 and m["accuracy"] is None and m["f1"] is None


def test_stages_and_feature_union_match_fused_features(spark):
    from pyspark.ml import Pipeline

    from fleetcast.operators.stages import TableFunction, feature_union

    r = readings_rows(spark, [(h, h) for h in range(40)])
    union = feature_union(r, [wide.sensor_bucket_features, wide.sensor_rolling_features], how="inner")
    fused = wide.telemetry_feature_table(r)
    cols = fused.columns
    assert sorted(map(tuple, union.select(*cols).dropna().collect())) == sorted(map(tuple, fused.collect()))
    staged = Pipeline(stages=[TableFunction(wide.sensor_bucket_features)]).fit(r).transform(r)
    assert staged.count() == wide.sensor_bucket_features(r).count()


def test_ranks_of_many_categories_are_spread_over_tasks(spark):
    from fleetcast.plans.profiling import category_frequencies

    # error names made up for the test
    log = spark.range(3000).selectExpr("1L AS machineID", "'2015-01-01 06:00:00' AS datetime", "concat('junk', id % 2000) AS errorID")
    machines, labelled = spark.createDataFrame([("model1",)], "model string"), spark.createDataFrame([("none",)], "comp_to_fail string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = category_frequencies({"errors": log}, machines, labelled).where("source = 'errors'")
        rows = out.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    rows.sort(key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) >= 2000
    assert rows == sorted(rows, key=lambda r: (-r["n"], r["category"]))
    assert len({r["task"] for r in rows}) > 1
