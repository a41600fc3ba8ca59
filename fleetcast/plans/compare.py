"""Reconciliations and audits: the two input routes against each other, the
readings anomaly mark against the flags, label counts against the failure log,
and a check that days since replacement are never negative."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.operators.timeseries import CHUNK_HOURS, by_hour, collapse_hourly
from fleetcast.plans.logs import hourly_readings
from fleetcast.plans.wide import (
    BUCKET_COLUMNS,
    bucket_features_from_hourly,
    failure_choice,
    hourly_sensor_rows,
)
from fleetcast.sources.schemas import COMPONENTS, ERROR_TYPES, KEY, TIME


def _inline(row: DataFrame, structs) -> DataFrame:
    return row.select(F.inline(F.array(*structs)))


def route_feature_agreement(readings: DataFrame, telemetry: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Per 3-hour sensor feature: keys in one route only, shared keys, shared keys
    whose values differ (relative difference above ``rel_tol`` or exactly one
    NULL) and the largest absolute difference."""
    w = bucket_features_from_hourly(hourly_sensor_rows(readings, CHUNK_HOURS), with_attributes=False)
    lg = bucket_features_from_hourly(hourly_readings(telemetry), with_attributes=False)
    w = w.select(KEY, TIME, F.lit(True).alias("_w"), *[F.col(c).alias(f"w_{c}") for c in BUCKET_COLUMNS])
    lg = lg.select(KEY, TIME, F.lit(True).alias("_l"), *[F.col(c).alias(f"l_{c}") for c in BUCKET_COLUMNS])
    j = w.join(lg, [KEY, TIME], "full")
    both = F.col("_w").isNotNull() & F.col("_l").isNotNull()
    aggs = [
        F.count(F.when(F.col("_w").isNotNull() & F.col("_l").isNull(), 1)).alias("wo"),
        F.count(F.when(F.col("_l").isNotNull() & F.col("_w").isNull(), 1)).alias("lo"),
        F.count(F.when(both, 1)).alias("bo"),
    ]
    for i, c in enumerate(BUCKET_COLUMNS):
        a, b = F.col(f"w_{c}"), F.col(f"l_{c}")
        diff = F.abs(a - b)
        one_null = a.isNull() != b.isNull()
        differ = one_null | (diff > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b)))
        aggs += [
            F.count(F.when(both & F.coalesce(differ, F.lit(False)), 1)).alias(f"d{i}"),
            F.max(F.when(both, diff)).alias(f"m{i}"),
        ]
    row = j.agg(*aggs)
    return _inline(row, [
        F.struct(F.lit(c).alias("feature"), F.col("wo").alias("n_wide_only"), F.col("lo").alias("n_logs_only"),
                 F.col("bo").alias("n_both"), F.col(f"d{i}").alias("n_differ"), F.col(f"m{i}").alias("max_abs_diff"))
        for i, c in enumerate(BUCKET_COLUMNS)
    ])


def anomaly_reconciliation(readings: DataFrame, flags: DataFrame) -> DataFrame:
    """Machine-hours marked anomalous in readings against machine-hours with any
    error or component failure in flags."""
    marks = [*ERROR_TYPES, *[f"failure_{c}" for c in COMPONENTS]]
    a = by_hour(readings.select(KEY, TIME, "anomaly")).groupBy(KEY, TIME).agg(F.bool_or("anomaly").alias("anomaly"))
    e = by_hour(flags.select(KEY, TIME, *marks)).groupBy(KEY, TIME).agg(
        F.bool_or(reduce(lambda x, y: x | y, [F.col(c) >= 1 for c in marks])).alias("event")
    )
    j = a.join(e, [KEY, TIME], "full")
    both = F.col("anomaly").isNotNull() & F.col("event").isNotNull()
    return j.agg(
        F.count(F.when(F.col("anomaly"), 1)).alias("anomaly_rows"),
        F.count(F.when(F.col("event"), 1)).alias("event_rows"),
        F.count(F.when(both & F.col("anomaly") & F.col("event"), 1)).alias("both"),
        F.count(F.when(both & F.col("anomaly") & ~F.col("event"), 1)).alias("anomaly_only"),
        F.count(F.when(both & F.col("event") & ~F.col("anomaly"), 1)).alias("event_only"),
    )


def negative_age_audit(days: DataFrame) -> DataFrame:
    """Per component (always four rows): rows, negative values and NULLs of the
    days-since-replacement table."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in COMPONENTS:
        aggs += [F.count(F.when(F.col(c) < 0, 1)).alias(f"neg_{c}"), F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}")]
    row = days.agg(*aggs)
    return _inline(row, [
        F.struct(F.lit(c).alias("component"), F.col("n").alias("n_rows"),
                 F.col(f"neg_{c}").alias("n_negative"), F.col(f"null_{c}").alias("n_null"))
        for c in COMPONENTS
    ])


def label_count_reconciliation(failures: DataFrame, flags: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per component: valid failures in the raw log, machine-hours flagged in
    flags, machine-hours whose failure label names it, and labelled rows."""
    log = failures.groupBy("label").agg(F.count(F.lit(1)).alias("log_failures"))
    marks = [f"failure_{c}" for c in COMPONENTS]
    hours = collapse_hourly(by_hour(flags.select(KEY, TIME, *marks, "failure")), marks, distinct_rows=False, extra={
        "failure": F.bool_or("failure"), **{f"_{m}": F.bool_or(F.col(m) >= 1) for m in marks}})
    fh = _inline(
        hours.withColumn("_f", failure_choice()).agg(
            *[F.count_if(F.col(f"_{m}")).alias(f"_{m}") for m in marks], *[F.count_if(F.col("_f") == m).alias(m) for m in marks]),
        [F.struct(F.lit(c).alias("label"), F.col(f"_failure_{c}").alias("flag_hours"), F.col(f"failure_{c}").alias("label_hours")) for c in COMPONENTS])
    lr = (
        labelled.where(F.col("comp_to_fail") != "none")
        .groupBy(F.regexp_replace("comp_to_fail", "^failure_", "").alias("label"))
        .agg(F.count(F.lit(1)).alias("labelled_rows"))
    )
    spark = flags.sparkSession
    grid = spark.createDataFrame([(c,) for c in COMPONENTS], "label string")
    out = grid.join(log, "label", "left").join(fh, "label", "left").join(lr, "label", "left")
    return out.select(
        F.col("label").alias("component"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("log_failures", "flag_hours", "label_hours", "labelled_rows")],
    )


def table_changes(old: DataFrame, new: DataFrame, label: str = "comp_to_fail", keys=(KEY, TIME)) -> DataFrame:
    """Rows that differ between two versions of a labelled table, with their labels.

    ``change`` is added, removed or changed. Numbers that differ by no more than a
    millionth of the larger of 1 and their size count as equal, and NULL equals NULL.
    Both versions are shuffled once, by their keys."""
    def differs(c: str, kind: str):
        a, b = F.col(f"_old.{c}"), F.col(f"_new.{c}")
        if kind not in ("double", "float", "int", "bigint"):
            return ~a.eqNullSafe(b)
        near = F.abs(a - b) <= 1e-6 * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
        return ~(a.eqNullSafe(b) | F.coalesce(near, F.lit(False)))

    values = [(c, kind) for c, kind in old.dtypes if c not in keys]
    sides = [df.select(*keys, F.struct(*[c for c, _ in values]).alias(name)) for df, name in ((old, "_old"), (new, "_new"))]
    both = sides[0].join(sides[1], list(keys), "full")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed") \
        .when(reduce(lambda x, y: x | y, [differs(c, kind) for c, kind in values]), "changed")
    return both.select(*keys, change.alias("change"), F.col(f"_old.{label}").alias("old_label"), F.col(f"_new.{label}").alias("new_label")) \
        .where("change IS NOT NULL")
