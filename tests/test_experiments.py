"""Model selection, feature stages, label scores and alert thresholds."""

from datetime import datetime, timedelta

import pytest
from conftest import sf_dir
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from fleetcast import jobs
from fleetcast.plans import alerts, model
from fleetcast.plans.wide import sensor_bucket_features


def test_scores_of_the_stored_model(spark):
    base = sf_dir("sf0.001")
    scores = jobs.failure_probability_scores(spark, base).persist()
    per_row = scores.groupBy("machineID", "datetime").agg(F.sum("score").alias("total"), F.max("score").alias("best"))
    assert per_row.where(F.abs(F.col("total") - 1) > 1e-6).count() == 0
    assert scores.where("score < 0 or score > 1").count() == 0
    predicted = jobs.predict_labels(spark, base).join(per_row, ["machineID", "datetime"])
    own = predicted.join(scores, ["machineID", "datetime"]).where("label = predicted")
    assert own.count() == jobs.scoring_table(spark, base).count()
    assert own.where("score < best").count() == 0
    scores.unpersist()
    report = jobs.alert_threshold_report(spark, base).orderBy("component", "threshold").collect()
    assert len(report) == 4 * 19
    for a, b in zip(report, report[1:]):
        if a.component == b.component:
            assert a.failures == b.failures and a.warned >= b.warned and a.alerts >= b.alerts and a.false_alerts >= b.false_alerts


def test_alert_thresholds(spark):
    start = datetime(2029, 1, 1)

    def at(hours):
        return start + timedelta(hours=hours)

    scores = [(1, at(24), 0.5), (1, at(48), 0.9), (1, at(96), 0.2), (2, at(48), 0.9)]
    rows = spark.createDataFrame([(m, t, "failure_comp2", s) for m, t, s in scores], "machineID long, datetime timestamp_ntz, label string, score double")
    # an off-grid failure, one exactly at an alert, and one too early to count
    failures = spark.createDataFrame([(1, at(49), "failure_comp2"), (1, at(96), "failure_comp2"), (1, at(5), "failure_comp2")],
                                     "machineID long, datetime timestamp_ntz, label string")
    got = {r.threshold: (r.failures, r.warned, r.alerts, r.false_alerts)
           for r in alerts.alert_threshold_report(rows, failures, start).where("component = 'failure_comp2'").collect()}
    assert got[5] == (2, 1, 4, 2)
    assert got[50] == (2, 1, 3, 2)
    assert got[95] == (2, 0, 0, 0)


def test_model_selection(spark):
    base = sf_dir("sf0.001")
    candidates = {"b_small": model.classifier(maxIter=1, maxDepth=2), "a_forest": RandomForestClassifier(seed=1, numTrees=3),
                  "c_same": RandomForestClassifier(seed=1, numTrees=3)}
    got = {r.candidate: r for r in jobs.model_selection(spark, base, candidates).collect()}
    best = min(got.values(), key=lambda r: (-r.f1, r.candidate))
    assert [r.candidate for r in got.values() if r.chosen] == [best.candidate]
    assert all((r.test_f1 is not None) == r.chosen and r.recall == pytest.approx(r.accuracy) for r in got.values())
    assert best.n_fit + best.n_validation + best.n_test == jobs.scoring_table(spark, base).count()
    kept, meta = model.load_model(spark, jobs._model_root(spark), f"{jobs.input_version(spark, base)}-selected")
    test = jobs.scoring_table(spark, base).where(F.col("datetime") >= F.lit(meta["split_time"]))
    assert model.measure(kept, test)["f1"] == pytest.approx(best.test_f1)


def test_feature_stages(spark):
    base = sf_dir("sf0.001")
    extra = {"own": lambda t: sensor_bucket_features(t.readings).select("machineID", "datetime", (F.col("voltmean_3h") * 2).alias("twice"))}
    got = {r.run: r for r in jobs.feature_stage_ablation(spark, base, extra, maxIter=2, maxDepth=2).collect()}
    assert {k: r.n_features for k, r in got.items()} == {
        "all_four": 27, "without_telemetry_3h": 17, "without_telemetry_24h": 19, "without_error_count": 22, "without_maint_count": 23, "with_own": 28}
    usual = jobs.train_and_evaluate(spark, base, maxIter=2, maxDepth=2).first()
    assert {(r.n_train, r.n_test) for r in got.values()} == {(usual.n_train, usual.n_test)}
    assert got["all_four"].f1 == pytest.approx(usual.f1)
