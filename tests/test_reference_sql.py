"""Each feature and label query against its reference SQL, run by DuckDB over
the same tables: the sf0.01 tables and a small copy with nulls, repeated rows
and repeated keys."""

import pytest

from conftest import assert_same_rows, sf_dir
from fleetcast.plans import logs, logs_sql, wide, wide_sql
from fleetcast.sources.tables import Tables

CASES = {
    "sensor_bucket_features": (lambda t: wide.sensor_bucket_features(t.readings), wide_sql.SENSOR_BUCKET_FEATURES_SQL),
    "sensor_rolling_features": (lambda t: wide.sensor_rolling_features(t.readings), wide_sql.SENSOR_ROLLING_FEATURES_SQL),
    "telemetry_feature_table": (lambda t: wide.telemetry_feature_table(t.readings), wide_sql.TELEMETRY_FEATURE_TABLE_SQL),
    "rolling_error_counts": (lambda t: wide.rolling_error_counts(t.flags), wide_sql.ROLLING_ERROR_COUNTS_SQL),
    "cumulative_maintenance_counts": (lambda t: wide.cumulative_maintenance_counts(t.flags), wide_sql.CUMULATIVE_MAINTENANCE_COUNTS_SQL),
    "event_feature_table": (lambda t: wide.event_feature_table(t.flags), wide_sql.EVENT_FEATURE_TABLE_SQL),
    "failure_labels": (lambda t: wide.failure_labels(t.readings, t.flags), wide_sql.FAILURE_LABELS_SQL),
    "wide_labeled_feature_table": (lambda t: wide.wide_labeled_feature_table(t.readings, t.flags), wide_sql.WIDE_LABELED_FEATURE_TABLE_SQL),
    "fleet_hour_grid": (lambda t: wide.fleet_hour_grid(t.readings), wide_sql.FLEET_HOUR_GRID_SQL),
    "hourly_readings": (lambda t: logs.hourly_readings(t.telemetry), logs_sql.HOURLY_READINGS_SQL),
    "telemetry_gap_report": (lambda t: logs.telemetry_gap_report(logs.hourly_readings(t.telemetry)), logs_sql.TELEMETRY_GAP_REPORT_SQL),
    "hourly_error_counts": (lambda t: logs.hourly_error_counts(t.errors), logs_sql.HOURLY_ERROR_COUNTS_SQL),
    "error_counts_from_log": (lambda t: logs.error_counts_from_log(t.errors, t.telemetry), logs_sql.ERROR_COUNTS_FROM_LOG_SQL),
    "days_since_replacement": (lambda t: logs.days_since_replacement(t.maint, t.telemetry), logs_sql.DAYS_SINCE_REPLACEMENT_SQL),
    "failure_labels_from_log": (lambda t: logs.failure_labels_from_log(t.telemetry, t.failures), logs_sql.FAILURE_LABELS_FROM_LOG_SQL),
    "logs_labeled_feature_table": (
        lambda t: logs.logs_labeled_feature_table(t.telemetry, t.errors, t.maint, t.failures, t.machines),
        logs_sql.LOGS_LABELED_FEATURE_TABLE_SQL,
    ),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, dataset, name):
    base = sf_dir(dataset)
    build, sql = CASES[name]
    assert_same_rows(build(Tables(spark, base)), base, sql)


# Short time chunks put many chunk edges inside the data: results must not
# depend on where a machine's history is split.
CHUNKED = {
    "sensor_bucket_features": (lambda t, c: wide.sensor_bucket_features(t.readings, c), wide_sql.SENSOR_BUCKET_FEATURES_SQL),
    "sensor_rolling_features": (lambda t, c: wide.sensor_rolling_features(t.readings, c), wide_sql.SENSOR_ROLLING_FEATURES_SQL),
    "cumulative_maintenance_counts": (lambda t, c: wide.cumulative_maintenance_counts(t.flags, c), wide_sql.CUMULATIVE_MAINTENANCE_COUNTS_SQL),
    "rolling_error_counts": (lambda t, c: wide.rolling_error_counts(t.flags, c), wide_sql.ROLLING_ERROR_COUNTS_SQL),
    "wide_labeled_feature_table": (lambda t, c: wide.wide_labeled_feature_table(t.readings, t.flags, c), wide_sql.WIDE_LABELED_FEATURE_TABLE_SQL),
    "error_counts_from_log": (lambda t, c: logs.error_counts_from_log(t.errors, t.telemetry, c), logs_sql.ERROR_COUNTS_FROM_LOG_SQL),
    "days_since_replacement": (lambda t, c: logs.days_since_replacement(t.maint, t.telemetry, None, c), logs_sql.DAYS_SINCE_REPLACEMENT_SQL),
    "logs_labeled_feature_table": (
        lambda t, c: logs.logs_labeled_feature_table(t.telemetry, t.errors, t.maint, t.failures, t.machines, c),
        logs_sql.LOGS_LABELED_FEATURE_TABLE_SQL,
    ),
}


@pytest.mark.parametrize("chunk_hours", [24, 51])
@pytest.mark.parametrize("name", sorted(CHUNKED))
def test_short_chunks_give_the_same_rows(spark, name, chunk_hours):
    base = sf_dir("sf0.01")
    build, sql = CHUNKED[name]
    assert_same_rows(build(Tables(spark, base), chunk_hours), base, sql)


def test_gap_report_with_short_chunks(spark):
    base = sf_dir("odd")
    t = Tables(spark, base)
    assert_same_rows(logs.telemetry_gap_report(logs.hourly_readings(t.telemetry), 24), base, logs_sql.TELEMETRY_GAP_REPORT_SQL)
