"""Profiling, reconciliation, analytics, ingest, split and metric jobs against
their reference SQL, run by DuckDB over the same tables."""

import pytest

from conftest import assert_same_rows, sf_dir
from fleetcast import jobs
from fleetcast.plans import analytics_sql as A
from fleetcast.plans.wide_sql import LABELED_TABLE_WITH_OFF_GRID_FAILURES_SQL

CASES = {
    "confusion_matrix": A.CONFUSION_MATRIX_SQL,
    "per_class_metrics": A.PER_CLASS_METRICS_SQL,
    "classification_metrics": A.CLASSIFICATION_METRICS_SQL,
    "chronological_split": A.CHRONOLOGICAL_SPLIT_SQL,
    "label_vocabulary": A.LABEL_VOCABULARY_SQL,
    "label_balance_by_split": A.LABEL_BALANCE_BY_SPLIT_SQL,
    "scoring_range": A.SCORING_RANGE_SQL,
    "distinct_machines_and_times": A.DISTINCT_MACHINES_AND_TIMES_SQL,
    "any_flag_rows": A.ANY_FLAG_ROWS_SQL,
    "anomaly_reconciliation": A.ANOMALY_RECONCILIATION_SQL,
    "ingest_telemetry_log": A.INGEST_TELEMETRY_LOG_SQL,
    "ingest_event_logs": A.INGEST_EVENT_LOGS_SQL,
    "ingest_wide_tables": A.INGEST_WIDE_TABLES_SQL,
    "component_lifetimes": A.COMPONENT_LIFETIMES_SQL,
    "time_between_failures": A.TIME_BETWEEN_FAILURES_SQL,
    "component_survival": A.COMPONENT_SURVIVAL_SQL,
    "feature_drift_report": A.FEATURE_DRIFT_REPORT_SQL,
    "wide_tables_from_logs": A.WIDE_TABLES_FROM_LOGS_SQL,
    "labeled_table_with_off_grid_failures": LABELED_TABLE_WITH_OFF_GRID_FAILURES_SQL,
    "errors_before_failure": A.ERRORS_BEFORE_FAILURE_SQL,
    "replacement_counts": A.REPLACEMENT_COUNTS_SQL,
    "daily_fleet_health": A.DAILY_FLEET_HEALTH_SQL,
    "top_error_machines": A.TOP_ERROR_MACHINES_SQL,
    "machine_event_timeline": A.MACHINE_EVENT_TIMELINE_SQL,
    "failure_counts_by_age": A.FAILURE_COUNTS_BY_AGE_SQL,
    "failure_rates_by_model": A.FAILURE_RATES_BY_MODEL_SQL,
    "age_histogram_by_model": A.AGE_HISTOGRAM_BY_MODEL_SQL,
    "sensor_series_range": A.SENSOR_SERIES_RANGE_SQL,
    "negative_age_audit": A.NEGATIVE_AGE_AUDIT_SQL,
    "label_count_reconciliation": A.LABEL_COUNT_RECONCILIATION_SQL,
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, dataset, name):
    base = sf_dir(dataset)
    assert_same_rows(getattr(jobs, name)(spark, base), base, CASES[name])
