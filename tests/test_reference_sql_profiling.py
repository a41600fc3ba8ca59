"""Profiling and inspection jobs against their reference SQL, plus the
approximate statistics against exact ones within their stated error."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, sf_dir
from fleetcast import jobs
from fleetcast.plans import profiling_sql as P

CASES = {
    "labeled_rows_of_class": P.LABELED_ROWS_OF_CLASS_SQL,
    "fleet_features_at_instant": P.FLEET_FEATURES_AT_INSTANT_SQL,
    "describe_columns": P.DESCRIBE_COLUMNS_SQL,
    "column_profile": P.COLUMN_PROFILE_SQL,
    "data_quality_report": P.DATA_QUALITY_REPORT_SQL,
    "category_frequencies": P.CATEGORY_FREQUENCIES_SQL,
    "sensor_shift_before_failure": P.SENSOR_SHIFT_BEFORE_FAILURE_SQL,
    "route_feature_agreement": P.ROUTE_FEATURE_AGREEMENT_SQL,
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, dataset, name):
    base = sf_dir(dataset)
    assert_same_rows(getattr(jobs, name)(spark, base), base, CASES[name])


def test_approx_daily_machines_within_five_percent(spark):
    base = sf_dir("sf0.01")
    got = {r["day"]: (r["rows"], r["machines"]) for r in jobs.approx_daily_reporting_machines(spark, base).collect()}
    exact = jobs.hourly_readings(spark, base).groupBy(F.to_date("datetime").alias("day")).agg(
        F.count_distinct("machineID").alias("m")
    )
    for r in exact.collect():
        assert abs(got[r["day"]][1] - r["m"]) <= 0.05 * r["m"]


def test_approx_percentiles_rank_error(spark):
    base = sf_dir("sf0.01")
    approx = jobs.approx_sensor_percentiles(spark, base).where("sensor = 'volt'").collect()
    hourly = jobs.hourly_readings(spark, base)
    models = jobs._t(spark, base).machines.select("machineID", F.lower(F.trim("model")).alias("model"))
    values = hourly.join(models, "machineID", "left").where(F.col("volt").isNotNull())
    by_model = {}
    for r in values.select("model", "volt").collect():
        by_model.setdefault(r["model"], []).append(r["volt"])
    for r in approx:
        xs = sorted(by_model[r["model"]])
        n = len(xs)
        assert r["n"] == n
        below = sum(1 for x in xs if x < r["value"])
        at_or_below = sum(1 for x in xs if x <= r["value"])
        target = r["p"] * n
        assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1


def test_exact_quartiles_with_heavy_ties(spark):
    # Flags are mostly zeros: one value holds most rows of each column.
    from fleetcast.plans.profiling import describe_columns
    from fleetcast.sources.schemas import FLAGS
    from fleetcast.sources.tables import read_table

    base = sf_dir("sf0.01")
    numeric = [f.name for f in FLAGS.fields if f.dataType.simpleString() in ("int", "bigint", "double")]
    sql = " UNION ALL ".join(
        f"SELECT '{c}', CAST(count({c}) AS BIGINT), avg({c}), stddev_samp({c}), CAST(min({c}) AS DOUBLE), "
        f"quantile_cont({c}, 0.25), quantile_cont({c}, 0.5), quantile_cont({c}, 0.75), CAST(max({c}) AS DOUBLE) FROM flags"
        for c in numeric
    )
    assert_same_rows(describe_columns(read_table(spark, base, "flags")), base, sql)
