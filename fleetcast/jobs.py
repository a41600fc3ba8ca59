"""Runnable jobs: one function per query, each taking a Spark session and the
folder holding the fleet tables, returning a DataFrame.

Jobs that store results (ingest, labelled tables, models) write below
``fleetcast.session.store_root(spark)``, a shared folder derived from the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.ml.param import Params
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.operators.events import clean_events
from fleetcast.plans import analytics, ingest, logs, metrics, model, profiling, wide
from fleetcast.session import checkpointed, configure, store_root
from fleetcast.sources.schemas import SCHEMAS, TIME
from fleetcast.sources.tables import Tables, input_state
from fleetcast.sources.versions import Versions

DEFAULT_MACHINE = 7


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(configure(spark), tables_dir)


def _wide_table(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return wide.wide_labeled_feature_table(t.readings, t.flags, materialize=checkpointed)


ROUTE_TABLES = {"wide": ("readings", "flags"), "logs": ("telemetry", "errors", "maint", "failures", "machines")}


def input_version(spark: SparkSession, tables_dir: str, route: str = "wide") -> str:
    """A version tag for what is derived from a route's input files. It changes
    with their names, sizes and times, so changed inputs are never answered from
    an earlier table or model."""
    return model.version_for(f"{tables_dir}|{input_state(spark, tables_dir, ROUTE_TABLES[route])}", route)


def _stored(spark, tables_dir, name: str, route: str = "wide") -> Versions:
    """The stored versions of a table that is derived from a route's inputs."""
    return Versions(spark, f"{store_root(spark)}/tables/{input_version(spark, tables_dir, route)}/{name}")


def store_table(df: DataFrame, versions: Versions) -> DataFrame:
    """Store a feature table as a new version and return the stored rows.

    Rows are sorted by time within each file. They are already grouped by machine and
    time chunk, so each file covers a bounded time span and Parquet's per-row-group
    time statistics let a look-up of an instant or a few days skip the rest; no small
    per-day files."""
    path = versions.new()
    df.sortWithinPartitions(TIME, "machineID").write.parquet(path)
    return df.sparkSession.read.parquet(versions.publish(path)).select(*df.columns)


def days_of(table: DataFrame, first_day, last_day) -> DataFrame:
    """Rows from ``first_day`` to ``last_day``, a time filter that reaches the Parquet scan."""
    from datetime import datetime, time, timedelta

    start, end = datetime.combine(first_day, time()), datetime.combine(last_day, time()) + timedelta(days=1)
    return table.where((F.col(TIME) >= F.lit(start).cast("timestamp_ntz")) & (F.col(TIME) < F.lit(end).cast("timestamp_ntz")))


def scoring_table(spark, tables_dir) -> DataFrame:
    """The stored wide labelled table, built and stored first if absent. Scoring
    filters it by key, so an instant or a machine is looked up without rebuilding
    any feature."""
    versions = _stored(spark, tables_dir, "wide_labeled")
    path = versions.current()
    if path is None:
        return store_table(_wide_table(spark, tables_dir), versions)
    return spark.read.parquet(path).select(*wide.WIDE_COLUMNS)


def _logs_table(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return logs.logs_labeled_feature_table(t.telemetry, t.errors, t.maint, t.failures, t.machines,
                                           materialize=checkpointed)


def _valid(spark, tables_dir, log: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return clean_events(getattr(t, log), log, t.machines)


def _hourly(spark, tables_dir) -> DataFrame:
    return logs.hourly_readings(_t(spark, tables_dir).telemetry)


def _day(instant):
    """The calendar date of an instant given as a datetime or as text."""
    from datetime import datetime

    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant)
    return instant.date()


def default_instant(labelled: DataFrame):
    """09:00 on the day five days before the latest feature time: a scoring
    instant inside the hold-out period with five days of data on both sides. A
    table without rows gives an instant without rows."""
    from datetime import datetime, timedelta

    last = labelled.select(F.max(TIME)).first()[0] or datetime(1970, 1, 6)
    day = datetime(last.year, last.month, last.day) - timedelta(days=5)
    return day + timedelta(hours=9)


# ------------------------------------------------------------------ features


def sensor_bucket_features(spark, tables_dir):
    """3-hour mean and sample deviation of each sensor per machine, with model and age at the bucket end."""
    return wide.sensor_bucket_features(_t(spark, tables_dir).readings)


def sensor_rolling_features(spark, tables_dir):
    """24-hour rolling mean and deviation of each sensor, sampled on the 3-hour grid."""
    return wide.sensor_rolling_features(_t(spark, tables_dir).readings)


def rolling_error_counts(spark, tables_dir):
    """Errors of each type in the last 24 hours per machine, on the 3-hour grid."""
    return wide.rolling_error_counts(_t(spark, tables_dir).flags)


def cumulative_maintenance_counts(spark, tables_dir):
    """Running replacement counts per component since the data starts, on the 3-hour grid."""
    return wide.cumulative_maintenance_counts(_t(spark, tables_dir).flags)


def telemetry_feature_table(spark, tables_dir):
    """3-hour and 24-hour sensor features side by side, complete rows only."""
    return wide.telemetry_feature_table(_t(spark, tables_dir).readings)


def event_feature_table(spark, tables_dir):
    """24-hour error counts and running replacement counts side by side, complete rows only."""
    return wide.event_feature_table(_t(spark, tables_dir).flags)


def failure_labels(spark, tables_dir):
    """The component failing at each complete sensor row or within its next seven rows, else none."""
    t = _t(spark, tables_dir)
    return wide.failure_labels(t.readings, t.flags, materialize=checkpointed)


def fleet_hour_grid(spark, tables_dir):
    """Every machine at every hour seen in the fleet, with its sensor values or NULL."""
    return wide.fleet_hour_grid(_t(spark, tables_dir).readings)


def wide_labeled_feature_table(spark, tables_dir):
    """Build the wide labelled table, store it as the current version and return the
    stored rows. Earlier versions stay readable."""
    return store_table(_wide_table(spark, tables_dir), _stored(spark, tables_dir, "wide_labeled"))


def labeled_table_with_off_grid_failures(spark, tables_dir):
    """The wide labelled table in which failures between two 3-hour grid times also
    label rows, stored beside the usual one."""
    t = _t(spark, tables_dir)
    rows = wide.wide_labeled_feature_table(t.readings, t.flags, materialize=checkpointed, off_grid=True)
    return store_table(rows, _stored(spark, tables_dir, "wide_labeled_off_grid"))


def hourly_readings(spark, tables_dir):
    """Clean hourly sensor means and distinct reading counts from the raw telemetry log."""
    return _hourly(spark, tables_dir)


def hourly_error_counts(spark, tables_dir):
    """Valid errors of each type per machine and clock hour from the raw error log."""
    return logs.hourly_error_counts(_t(spark, tables_dir).errors)


def error_counts_from_log(spark, tables_dir):
    """24-hour error counts on the 3-hour grid, errors placed on the telemetry hours."""
    t = _t(spark, tables_dir)
    return logs.error_counts_from_log(t.errors, t.telemetry)


def days_since_replacement(spark, tables_dir):
    """Fractional days since each component's latest replacement, per telemetry hour."""
    t = _t(spark, tables_dir)
    return logs.days_since_replacement(t.maint, t.telemetry)


def failure_labels_from_log(spark, tables_dir):
    """Labels of the logs-route feature rows from the raw failure log, one row per failing component."""
    t = _t(spark, tables_dir)
    return logs.failure_labels_from_log(t.telemetry, t.failures)


def telemetry_gap_report(spark, tables_dir):
    """Runs of missing hours in each machine's hourly telemetry."""
    return logs.telemetry_gap_report(_hourly(spark, tables_dir))


def logs_labeled_feature_table(spark, tables_dir):
    """Build the labelled table from the raw logs, store it and return it."""
    return store_table(_logs_table(spark, tables_dir), _stored(spark, tables_dir, "logs_labeled", "logs"))


def route_feature_agreement(spark, tables_dir):
    """The 3-hour sensor features of both input routes compared on their shared keys."""
    from fleetcast.plans.compare import route_feature_agreement as agree

    t = _t(spark, tables_dir)
    return agree(t.readings, t.telemetry)


# -------------------------------------------------------------------- ingest


def _ingested(spark, tables_dir, name: str, ingest_into) -> DataFrame:
    """Store what a job ingests as a new version. ``ingest_into`` gets the new folder."""
    versions = Versions(spark, f"{store_root(spark)}/ingest/{model.version_for(tables_dir)}/{name}")
    path = versions.new()
    out = ingest_into(configure(spark), tables_dir, path)
    versions.publish(path)
    return out


def ingest_telemetry_log(spark, tables_dir):
    """Classify raw telemetry rows, store quarantine and clean hourly tables, return rows per reason."""
    return _ingested(spark, tables_dir, "telemetry", ingest.ingest_telemetry_log)


def ingest_event_logs(spark, tables_dir):
    """Classify the raw event-log rows, store quarantine and clean tables, return rows per log and reason."""
    return _ingested(spark, tables_dir, "events", ingest.ingest_event_logs)


def ingest_wide_tables(spark, tables_dir):
    """Check and store the prepared wide tables and summarise what each holds."""
    return _ingested(spark, tables_dir, "wide", ingest.ingest_wide_tables)


def wide_tables_from_logs(spark, tables_dir):
    """Prepare and store the two wide input tables from the five raw logs."""
    return _ingested(spark, tables_dir, "wide_from_logs", ingest.wide_tables_from_logs)


# ----------------------------------------------------------------- profiling


def data_quality_report(spark, tables_dir):
    """NULLs, repeated rows and distinct values per input table and column."""
    return profiling.data_quality_report(_t(spark, tables_dir).all())


def column_profile(spark, tables_dir):
    """Type, position and non-NULL count of every column of every input table."""
    return profiling.column_profile(_t(spark, tables_dir).all())


def describe_columns(spark, tables_dir, table: str = "readings"):
    """Count, mean, deviation, minimum, exact quartiles and maximum of a table's numeric columns."""
    if table == "hourly_readings":
        df = _hourly(spark, tables_dir)
    elif table in SCHEMAS:
        df = getattr(_t(spark, tables_dir), table)
    elif table == "wide_labeled_feature_table":
        df = scoring_table(spark, tables_dir)
    else:
        raise ValueError(f"unknown table {table}")
    return profiling.describe_columns(df, materialize=checkpointed)


def category_frequencies(spark, tables_dir):
    """Frequency and rank of each category in the event logs, machine models and labels."""
    t = _t(spark, tables_dir)
    return profiling.category_frequencies(
        {"errors": t.errors, "maint": t.maint, "failures": t.failures}, t.machines, scoring_table(spark, tables_dir)
    )


def age_histogram_by_model(spark, tables_dir):
    """Machine ages in 20 shared equal-width bins, counted per model."""
    return profiling.age_histogram_by_model(_t(spark, tables_dir).machines)


def sensor_series_range(spark, tables_dir, machine: int = DEFAULT_MACHINE, sensor: str = "volt",
                        start=None, end=None):
    """One machine's hourly values of one sensor strictly between two times;
    by default the three days after the machine's first reading hour."""
    hourly = _hourly(spark, tables_dir)
    if start is None:
        first = hourly.where(F.col("machineID") == machine).select(F.min(TIME)).scalar()
        start = first
        end = first + F.make_dt_interval(F.lit(3)) if end is None else F.lit(end).cast("timestamp_ntz")
    return profiling.sensor_series_range(hourly, machine, sensor, start, end)


def any_flag_rows(spark, tables_dir):
    """Flags rows with any error or component failure marked with 1."""
    return profiling.any_flag_rows(_t(spark, tables_dir).flags)


def labeled_rows_of_class(spark, tables_dir, label: str = "failure_comp4", n: int = 16):
    """The first n labelled rows of one class, by machine and time."""
    return profiling.labeled_rows_of_class(scoring_table(spark, tables_dir), label, n)


def fleet_features_at_instant(spark, tables_dir, instant=None):
    """The labelled feature rows of all machines at one instant."""
    table = scoring_table(spark, tables_dir)
    return profiling.fleet_features_at_instant(table, instant or default_instant(table))


def distinct_machines_and_times(spark, tables_dir):
    """Distinct machines and feature times of the labelled table with row counts."""
    return profiling.distinct_machines_and_times(scoring_table(spark, tables_dir))


def anomaly_reconciliation(spark, tables_dir):
    """Readings' anomaly marks against the flags' errors and failures, per machine-hour."""
    from fleetcast.plans.compare import anomaly_reconciliation as recon

    t = _t(spark, tables_dir)
    return recon(t.readings, t.flags)


def negative_age_audit(spark, tables_dir):
    """Negative and NULL days-since-replacement values per component (negatives should be none)."""
    from fleetcast.plans.compare import negative_age_audit as audit

    return audit(days_since_replacement(spark, tables_dir))


def label_count_reconciliation(spark, tables_dir):
    """Failures in the raw log, flagged hours, label hours and labelled rows per component."""
    from fleetcast.plans.compare import label_count_reconciliation as recon

    t = _t(spark, tables_dir)
    return recon(clean_events(t.failures, "failures", t.machines), t.flags, scoring_table(spark, tables_dir))


# ----------------------------------------------------------------- analytics


def failure_rates_by_model(spark, tables_dir):
    """Failures per machine-year per model and component."""
    t = _t(spark, tables_dir)
    return analytics.failure_rates_by_model(_valid(spark, tables_dir, "failures"), t.machines, _hourly(spark, tables_dir))


def component_lifetimes(spark, tables_dir):
    """Days each failed component had been in service since its previous replacement."""
    return analytics.component_lifetimes(_valid(spark, tables_dir, "failures"), _valid(spark, tables_dir, "maint"))


def time_between_failures(spark, tables_dir):
    """Mean and median days between consecutive failures per component."""
    return analytics.time_between_failures(_valid(spark, tables_dir, "failures"), checkpointed)


def component_survival(spark, tables_dir):
    """Share of components still working after so many days in service."""
    return analytics.component_survival(_valid(spark, tables_dir, "failures"), _valid(spark, tables_dir, "maint"))


def errors_before_failure(spark, tables_dir):
    """Errors of each type in the 24 hours before each failure."""
    return analytics.errors_before_failure(_valid(spark, tables_dir, "failures"), _valid(spark, tables_dir, "errors"))


def sensor_shift_before_failure(spark, tables_dir):
    """Mean per-machine z-score of each sensor in the 48 hours before failures, per component."""
    return analytics.sensor_shift_before_failure(_valid(spark, tables_dir, "failures"), _hourly(spark, tables_dir))


def replacement_counts(spark, tables_dir):
    """Replacements per machine and component, at a failure or scheduled."""
    return analytics.replacement_counts(_valid(spark, tables_dir, "maint"), _valid(spark, tables_dir, "failures"))


def daily_fleet_health(spark, tables_dir):
    """Machines reporting, readings, sensor means and event counts per day."""
    return analytics.daily_fleet_health(
        _hourly(spark, tables_dir), _valid(spark, tables_dir, "errors"),
        _valid(spark, tables_dir, "maint"), _valid(spark, tables_dir, "failures"),
    )


def top_error_machines(spark, tables_dir, k: int = 10):
    """The k machines with the most errors of each type."""
    return analytics.top_error_machines(_valid(spark, tables_dir, "errors"), k)


def machine_event_timeline(spark, tables_dir, machine: int = DEFAULT_MACHINE):
    """One machine's errors, replacements and failures in time order."""
    return analytics.machine_event_timeline(
        _valid(spark, tables_dir, "errors"), _valid(spark, tables_dir, "maint"),
        _valid(spark, tables_dir, "failures"), machine,
    )


def failure_counts_by_age(spark, tables_dir):
    """Machines, failures and failures per machine by machine age."""
    return analytics.failure_counts_by_age(_valid(spark, tables_dir, "failures"), _t(spark, tables_dir).machines)


def approx_sensor_percentiles(spark, tables_dir):
    """Approximate sensor percentiles per machine model, with exact value counts."""
    return analytics.approx_sensor_percentiles(_hourly(spark, tables_dir), _t(spark, tables_dir).machines)


def approx_daily_reporting_machines(spark, tables_dir):
    """Rows and an approximate count of distinct reporting machines per day."""
    return analytics.approx_daily_reporting_machines(_t(spark, tables_dir).telemetry)


def feature_drift_report(spark, tables_dir, ratio: float = 0.5):
    """How far each model feature has moved from the train part, month by month."""
    from fleetcast.plans.drift import feature_drift_report as drift

    return drift(scoring_table(spark, tables_dir), ratio, checkpointed)


# ------------------------------------------------------- split and metrics


def chronological_split(spark, tables_dir, ratio: float = 0.3):
    """Each labelled row's part, train before the split time and test from it on."""
    return model.chronological_split(scoring_table(spark, tables_dir), ratio)


def label_vocabulary(spark, tables_dir, ratio: float = 0.5):
    """Sorted labels of the training rows with their 0-based index and count.
    The index is the label's position in the sorted label set (a scalar of at
    most a handful of values), so no global ordering of rows is needed."""
    table = scoring_table(spark, tables_dir)
    train = table.where(F.col(TIME) < model.split_time(table, ratio))
    counts = train.groupBy(F.col("comp_to_fail").alias("label")).agg(F.count(F.lit(1)).alias("n_train"))
    ordered = counts.select(F.sort_array(F.collect_list("label"))).scalar()
    return counts.select("label", (F.array_position(ordered, F.col("label")) - 1).cast("int").alias("index"), "n_train")


def label_balance_by_split(spark, tables_dir, ratio: float = 0.5):
    """Rows and share of each label in the train and test parts."""
    from fleetcast.sources.schemas import FAILURE_LABELS, NO_FAILURE

    table = scoring_table(spark, tables_dir)
    s = model.split_time(table, ratio)
    parts = table.select(F.when(F.col(TIME) < s, "train").otherwise("test").alias("part"), F.col("comp_to_fail").alias("label"))
    counts = parts.groupBy("part", "label").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame(
        [(p, lab) for p in ("train", "test") for lab in FAILURE_LABELS + (NO_FAILURE,)], "part string, label string"
    )
    from pyspark.sql import Window

    full = grid.join(counts, ["part", "label"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy("part"))
    return full.withColumn("share", F.coalesce(F.try_divide(F.col("n").cast("double"), F.when(total > 0, total)), F.lit(0.0)))


def _rule_test_rows(spark, tables_dir, ratio: float = 0.5):
    table = scoring_table(spark, tables_dir)
    test = table.where(F.col(TIME) >= model.split_time(table, ratio))
    return metrics.rule_predictions(test).select(F.col("comp_to_fail").alias("actual"), "predicted")


def confusion_matrix(spark, tables_dir):
    """Test rows by actual and predicted label (fixed-rule predictions), zeros included."""
    return metrics.confusion_counts(_rule_test_rows(spark, tables_dir))


def classification_metrics(spark, tables_dir):
    """Accuracy, weighted precision and recall and their harmonic F1 (fixed-rule predictions)."""
    return metrics.metrics_from_confusion(metrics.confusion_counts(_rule_test_rows(spark, tables_dir)))


def per_class_metrics(spark, tables_dir):
    """Support, precision, recall and F1 per label (fixed-rule predictions)."""
    return metrics.per_class_from_confusion(metrics.confusion_counts(_rule_test_rows(spark, tables_dir)))


def scoring_range(spark, tables_dir, ratio: float = 0.5):
    """The instants open for scoring: from the split time to the latest feature time."""
    table = scoring_table(spark, tables_dir)
    s = model.split_time(table, ratio)
    return table.where(F.col(TIME) >= s).agg(
        F.max(TIME).alias("last_time"), F.count_distinct(TIME).alias("n_times")
    ).select(s.alias("first_time"), "last_time", "n_times")


def encode_features(spark, tables_dir):
    """Each labelled row's numeric feature vector with one-hot model levels."""
    return model.encode_features(scoring_table(spark, tables_dir))


# --------------------------------------------------------------- the model


def _model_root(spark) -> str:
    return f"{store_root(spark)}/models"


def _model_version(spark, tables_dir, route: str, settings: dict) -> str:
    """The version of a model: that of its inputs, and another one for settings
    other than the usual ones, so that scoring never takes up a trial by chance."""
    def told(value):
        """Classifiers are told apart by kind and settings, not by their random names."""
        if not isinstance(value, Params):
            return str(value)
        return f"{type(value).__name__}{sorted((p.name, told(v)) for p, v in value.extractParamMap().items())}"

    version = input_version(spark, tables_dir, route)
    settings = {k: told(v) if isinstance(v, Params) else v for k, v in settings.items()}
    return version if settings == {"ratio": 0.5} else model.version_for(f"{version}|{sorted(settings.items())}", route)


def train_and_evaluate(spark, tables_dir, version: str | None = None, ratio: float = 0.5, **params):
    """Train on the first ``ratio`` of the wide labelled table's times, store the
    model version and return the hold-out metrics. ``params`` are settings of the trees,
    or another classifier as ``estimator``."""
    labelled = wide_labeled_feature_table(spark, tables_dir)
    version = version or _model_version(spark, tables_dir, "wide", {"ratio": ratio, **params})
    return model.train_and_evaluate(spark, labelled, _model_root(spark), version, ratio=ratio, **params)


def train_and_evaluate_from_logs(spark, tables_dir, version: str | None = None, ratio: float = 0.5, **params):
    """Train and evaluate the classifier on the labelled table built from the raw logs."""
    labelled = logs_labeled_feature_table(spark, tables_dir)
    version = version or _model_version(spark, tables_dir, "logs", {"ratio": ratio, **params})
    return model.train_and_evaluate(spark, labelled, _model_root(spark), version, label=model.LOGS_LABEL, ratio=ratio, **params)


def own_evaluation_report(spark, tables_dir, evaluations=None, version: str | None = None, ratio: float = 0.5, **params):
    """Train the classifier, evaluate it with the caller's own measures, and report what is
    stored with the model. ``evaluations`` are functions by name, from test rows with
    their ``predicted`` label to named numbers."""
    from fleetcast.plans.evaluation import failures_caught, usual

    evaluations = evaluations or {"usual": usual(model.WIDE_LABEL), "own": failures_caught(model.WIDE_LABEL)}
    version = version or _model_version(spark, tables_dir, "wide", {"ratio": ratio, **params})
    model.train_and_evaluate(spark, scoring_table(spark, tables_dir), _model_root(spark), version, ratio=ratio, evaluations=evaluations, **params)
    return spark.read.parquet(f"{model.model_path(spark, _model_root(spark), version)}/evaluations")


def own_stage_forecast(spark, tables_dir, stages=None, ratio: float = 0.5, version: str = "own-stages", instant=None,
                       machine: int | None = None, **params):
    """Train on the caller's own feature stages, save them with the model, and score the test
    rows in a new session from the saved version alone."""
    from fleetcast.plans import experiments

    stages = stages or {**experiments.STAGES, "sensor_shift": experiments.sensor_shift}
    rows = checkpointed(experiments.with_stages(_t(spark, tables_dir), scoring_table(spark, tables_dir), stages))
    model.train_and_evaluate(spark, rows, _model_root(spark), f"{input_version(spark, tables_dir)}-{version}", ratio=ratio, stages=stages, **params)
    other = spark.newSession()
    other.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    return stage_forecast(other, tables_dir, version, instant, machine)


def stage_forecast(spark, tables_dir, version: str = "own-stages", instant=None, machine: int | None = None):
    """Score the test rows with a saved model that brings its own feature stages; only
    those of one instant or machine if given."""
    from fleetcast.plans import experiments

    m, meta = model.load_model(spark, _model_root(spark), f"{input_version(spark, tables_dir)}-{version}")
    labelled = scoring_table(spark, tables_dir).where(F.col(TIME) >= F.lit(meta["split_time"]))
    if instant is not None:
        labelled = labelled.where(F.col(TIME) == F.lit(instant).cast("timestamp_ntz"))
    if machine is not None:
        labelled = labelled.where(F.col("machineID") == machine)
    rows = experiments.with_stages(_t(spark, tables_dir), labelled, meta["stages"])
    return model.predict(m, rows).select("machineID", TIME, "predicted", F.col(model.WIDE_LABEL).alias("actual"))


def ensure_model(spark, tables_dir, version: str | None = None):
    """Load the stored wide-route model version, training it first if absent."""
    version = version or input_version(spark, tables_dir)
    root = _model_root(spark)
    if model.model_path(spark, root, version) is None:
        train_and_evaluate(spark, tables_dir, version).collect()
    return model.load_model(spark, root, version)


def _fitted(spark, tables_dir):
    """A newly fitted model, its metadata and the table whose earlier part it was fitted on."""
    table = scoring_table(spark, tables_dir)
    split = table.select(model.split_time(table, 0.5).alias("s")).first()["s"]
    m = model.train_classifier(table.where(F.col(TIME) < F.lit(split)), model.WIDE_LABEL)
    return m, {"split_time": split, "labels": model.label_vocabulary(m), "levels": model.model_levels(m)}, table


def train_classifier(spark, tables_dir, version: str = "latest-fit"):
    """Fit the classifier on the training part, store it, and describe what is kept with it."""
    from fleetcast.plans.scoring import describe_model

    m, meta, _ = _fitted(spark, tables_dir)
    model.save_model(spark, m, _model_root(spark), f"{input_version(spark, tables_dir)}-{version}", meta["split_time"])
    return describe_model(spark, m, meta)


def predict_labels(spark, tables_dir):
    """The stored model's predicted label beside the actual one for every labelled row."""
    m, _ = ensure_model(spark, tables_dir)
    return model.predict(m, scoring_table(spark, tables_dir)).withColumnRenamed("comp_to_fail", "actual").select(
        "machineID", TIME, "predicted", "actual"
    )


def failure_probability_scores(spark, tables_dir):
    """The stored model's probability of every label for each labelled row."""
    m, _ = ensure_model(spark, tables_dir)
    return model.label_scores(m, scoring_table(spark, tables_dir))


def alert_threshold_report(spark, tables_dir):
    """Failures warned of and false alerts per component and score threshold."""
    from fleetcast.plans import alerts

    m, meta = ensure_model(spark, tables_dir)
    test = scoring_table(spark, tables_dir).where(F.col(TIME) >= F.lit(meta["split_time"]))
    failures = alerts.component_failures(_t(spark, tables_dir).flags)
    return alerts.alert_threshold_report(model.label_scores(m, test), failures, meta["split_time"], materialize=checkpointed)


def model_selection(spark, tables_dir, candidates=None, ratio: float = 0.5, version: str = "selected"):
    """Compare classifiers on past data, keep the best and report it on later data."""
    from fleetcast.plans.experiments import model_selection as select

    version = f"{input_version(spark, tables_dir)}-{version}"
    return select(scoring_table(spark, tables_dir), _model_root(spark), version, candidates, ratio)


def feature_stage_ablation(spark, tables_dir, extra=None, **params):
    """What each feature stage adds to the forecast; ``extra`` are stages of the caller's own."""
    from fleetcast.plans.experiments import feature_stage_ablation as ablation

    return ablation(spark, _t(spark, tables_dir), scoring_table(spark, tables_dir), extra, materialize=checkpointed, **params)


def fleet_snapshot(spark, tables_dir, instant=None):
    """Predicted beside actual label for every machine at one instant."""
    from fleetcast.plans.scoring import fleet_snapshot as snap

    m, _ = ensure_model(spark, tables_dir)
    table = scoring_table(spark, tables_dir)
    instant = instant or default_instant(table)
    return snap(m, days_of(table, _day(instant), _day(instant)), instant)


def machine_alert(spark, tables_dir, machine: int = DEFAULT_MACHINE, instant=None):
    """Whether a machine is predicted to have a failing component at one instant, and which."""
    from fleetcast.plans.scoring import machine_alert as alert

    m, _ = ensure_model(spark, tables_dir)
    table = scoring_table(spark, tables_dir)
    instant = instant or default_instant(table)
    return alert(spark, m, days_of(table, _day(instant), _day(instant)), machine, instant)


def prediction_timeline(spark, tables_dir, machine: int = DEFAULT_MACHINE, instant=None):
    """One machine's predicted label at the same time of day over five days either side of an instant."""
    from fleetcast.plans.scoring import prediction_timeline as timeline

    from datetime import timedelta

    m, _ = ensure_model(spark, tables_dir)
    table = scoring_table(spark, tables_dir)
    instant = instant or default_instant(table)
    day = _day(instant)
    return timeline(spark, m, days_of(table, day - timedelta(days=5), day + timedelta(days=5)), machine, instant)


def model_save_load_roundtrip(spark, tables_dir, version: str = "roundtrip"):
    """Hold-out predictions of the model before and after saving and reloading it."""
    from fleetcast.plans.scoring import save_load_roundtrip

    m, meta, table = _fitted(spark, tables_dir)
    return save_load_roundtrip(spark, m, meta, table, _model_root(spark), version)


def holdout_class_recall(spark, tables_dir):
    """Hold-out support, correct predictions and recall per label of the model's vocabulary."""
    from fleetcast.plans.scoring import holdout_class_recall as recall

    m, meta = ensure_model(spark, tables_dir)
    return recall(m, meta, scoring_table(spark, tables_dir))


# ----------------------------------------------------------------- streaming


def _stream_dir(spark, tables_dir, name, run: str | None = None) -> str:
    """State folder of a streaming job. Each call starts a new run unless
    ``run`` names an earlier one to continue (its checkpoint and stored state
    are then resumed)."""
    import uuid

    return f"{store_root(spark)}/streams/{model.version_for(tables_dir)}/{name}/{run or uuid.uuid4().hex}"


def stream_telemetry_ingest(spark, tables_dir, run=None):
    """Streaming: validate arriving telemetry and keep the clean hourly readings current."""
    from fleetcast.streaming import jobs as s

    return s.stream_telemetry_ingest(configure(spark), tables_dir, _stream_dir(spark, tables_dir, "telemetry_ingest", run))


def stream_bucket_features(spark, tables_dir, run=None):
    """Streaming: keep the 3-hour sensor features current as readings arrive."""
    from fleetcast.streaming import jobs as s

    return s.stream_bucket_features(configure(spark), tables_dir, _stream_dir(spark, tables_dir, "bucket_features", run))


def stream_rolling_sensor_features(spark, tables_dir, run=None):
    """Streaming: keep the 24-hour rolling sensor features current as readings arrive."""
    from fleetcast.streaming import jobs as s

    return s.stream_rolling_sensor_features(configure(spark), tables_dir, _stream_dir(spark, tables_dir, "rolling_sensor_features", run))


def stream_rolling_error_counts(spark, tables_dir, run=None):
    """Streaming: keep the 24-hour error counts current as errors and readings arrive."""
    from fleetcast.streaming import jobs as s

    return s.stream_rolling_error_counts(configure(spark), tables_dir, _stream_dir(spark, tables_dir, "rolling_error_counts", run))


def stream_anomaly_hours(spark, tables_dir, run=None):
    """Streaming: emit each machine-hour with an error or failure as flags arrive."""
    from fleetcast.streaming import jobs as s

    return s.stream_anomaly_hours(configure(spark), tables_dir, _stream_dir(spark, tables_dir, "anomaly_hours", run))


def stream_failure_labels(spark, tables_dir, run=None):
    """Streaming: keep failure labels current as readings and failures arrive."""
    from fleetcast.streaming import jobs as s

    return s.stream_failure_labels(configure(spark), tables_dir, _stream_dir(spark, tables_dir, "failure_labels", run))


def stream_fleet_scoring(spark, tables_dir, run=None):
    """Streaming: keep the stored model's prediction for every labelled row current."""
    from fleetcast.streaming import jobs as s

    m, _ = ensure_model(spark, tables_dir)
    return s.stream_fleet_scoring(configure(spark), tables_dir, _stream_dir(spark, tables_dir, "fleet_scoring", run), m)


def feature_table_upsert(spark, tables_dir, cut=None, run=None):
    """Merge newly arrived readings and flags into the stored labelled table by key."""
    from fleetcast.streaming import jobs as s

    return s.feature_table_upsert(configure(spark), tables_dir, _stream_dir(spark, tables_dir, "feature_table_upsert", run), cut)
