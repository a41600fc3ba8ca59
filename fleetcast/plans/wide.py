"""Wide route: features and labels from the prepared ``readings`` and ``flags``
tables (one row per machine-hour).

Plan shape: each input is hash-partitioned by machine once; de-duplication,
the hourly collapse, bucket aggregates, per-machine windows and the joins on
(machine, bucket end) then reuse that partitioning, so the labelled table costs
one exchange per input table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.columns import epoch_seconds, normalise_label
from fleetcast.operators.timeseries import (
    CHUNK_HOURS,
    at_bucket_end,
    by_machine,
    chunk_of,
    collapse_hourly,
    earlier_chunks,
    first_present,
    first_row,
    global_positions,
    in_bucket,
    owns,
    owns_bucket,
    reach_back_labels,
    rolling_stat_columns,
    rolling_sum_columns,
    running_total_columns,
    with_bucket_roles,
    with_chunks,
    with_seconds,
)
from fleetcast.sources.schemas import COMPONENTS, ERROR_TYPES, KEY, NO_FAILURE, SENSORS, TIME

LABEL = "comp_to_fail"
LABEL_REACH = 7

BUCKET_COLUMNS = [f"{s}mean_3h" for s in SENSORS] + [f"{s}sd_3h" for s in SENSORS]
ROLLING_COLUMNS = [f"{s}mean_24h" for s in SENSORS] + [f"{s}sd_24h" for s in SENSORS]
ERROR_COUNT_COLUMNS = [f"{e}count" for e in ERROR_TYPES]
MAINT_COUNT_COLUMNS = [f"maint_{c}_count" for c in COMPONENTS]
TELEMETRY_FEATURE_COLUMNS = BUCKET_COLUMNS + ["model", "age"] + ROLLING_COLUMNS
WIDE_COLUMNS = (
    [KEY, TIME] + TELEMETRY_FEATURE_COLUMNS + ERROR_COUNT_COLUMNS + MAINT_COUNT_COLUMNS + [LABEL]
)


def all_present(cols) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


# ---------------------------------------------------------------- sensor side


SENSOR_EXTRA = {
    "model": lambda: F.max(normalise_label("model")),
    "age": lambda: F.max("age"),
    "anomaly": lambda: F.bool_or("anomaly"),
}

# Rows a bucket's features need: 23 hours before its first hour (24-hour
# frames) and the row exactly at its end (model, age, failure at T).
LOOK_BACK_HOURS = 23
LOOK_AHEAD_HOURS = 0


def hourly_sensor_rows(readings: DataFrame, chunk_hours: int | None = None) -> DataFrame:
    """Readings collapsed to one row per (machine, hour): identical rows count
    once, each sensor is the mean of its non-NULL values, and the hour's model
    (trimmed, lower-cased) and age take a non-NULL value when one exists.

    With ``chunk_hours`` the raw rows are first assigned to (machine, time
    chunk) with their halo copies and partitioned on that pair, so the collapse
    and every later window share one exchange and a machine's history is spread
    over several tasks; the output then carries ``_chunk``.
    """
    extra = {n: f() for n, f in SENSOR_EXTRA.items()}
    if not chunk_hours:
        return collapse_hourly(by_machine(readings), SENSORS, extra=extra)
    chunked = with_chunks(readings, chunk_hours, LOOK_BACK_HOURS, LOOK_AHEAD_HOURS).repartition(KEY, "_chunk")
    return collapse_hourly(chunked, SENSORS, key=[KEY, "_chunk"], extra=extra)


def _chunked(hourly: DataFrame, chunk_hours: int) -> DataFrame:
    if "_chunk" in hourly.columns:
        return hourly
    return with_chunks(hourly, chunk_hours, LOOK_BACK_HOURS, LOOK_AHEAD_HOURS).repartition(KEY, "_chunk")


def sensor_buckets(hourly: DataFrame, with_attributes: bool = True, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """All sensor features of each (machine, bucket end ``T``) in one aggregate.

    The 24-hour rolling frames are evaluated once per machine-hour within
    (machine, time chunk) partitions; one grouping by (machine, chunk, ``T``)
    then yields the 3-hour statistics, the rolling values at the bucket's
    earliest hour where each is non-NULL (covering ``T-26h`` to ``T-1h``) and,
    with ``with_attributes``, model and age of the row exactly at ``T``. Each
    bucket is kept only in the chunk holding its start. ``_has`` marks buckets
    holding at least one hour.
    """
    attrs = ["model", "age"] if with_attributes else []
    parts = [KEY, "_chunk"]
    h = _chunked(hourly, chunk_hours)
    rolling = rolling_stat_columns(SENSORS, key=parts)
    rolled = with_seconds(h).select(
        KEY, "_chunk", TIME, *SENSORS, *attrs, *[c.alias(n) for n, c in rolling.items()]
    )
    aggs = [F.avg(in_bucket(s)).alias(f"{s}mean_3h") for s in SENSORS]
    aggs += [F.stddev_samp(in_bucket(s)).alias(f"{s}sd_3h") for s in SENSORS]
    aggs += [first_present(c).alias(c) for c in ROLLING_COLUMNS]
    aggs += [at_bucket_end(a).alias(a) for a in attrs]
    aggs.append(F.bool_or("_in").alias("_has"))
    grouped = with_bucket_roles(rolled).groupBy(KEY, "_chunk", "_T").agg(*aggs)
    return grouped.where(owns_bucket("_T", 3, chunk_hours)).withColumnRenamed("_T", TIME)


def bucket_features_from_hourly(hourly: DataFrame, with_attributes: bool = True,
                                chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """3-hour mean and deviation of each sensor; with ``with_attributes`` the
    machine's model and age at exactly the bucket end ``T`` (NULL without a row
    at ``T``)."""
    attrs = ["model", "age"] if with_attributes else []
    b = sensor_buckets(hourly, with_attributes, chunk_hours)
    return b.where("_has").select(KEY, TIME, *BUCKET_COLUMNS, *attrs)


def rolling_features_from_hourly(hourly: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """24-hour rolling sensor features sampled on the 3-hour grid at the bucket's
    start: at ``T`` they cover readings from ``T-26h`` to ``T-1h``."""
    b = sensor_buckets(hourly, with_attributes=False, chunk_hours=chunk_hours)
    return b.where(F.col("_has") & F.col("voltmean_24h").isNotNull()).select(KEY, TIME, *ROLLING_COLUMNS)


def sensor_bucket_features(readings: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """Per machine and 3-hour bucket: mean and sample standard deviation of each
    sensor, with the machine's model and age at the bucket end."""
    return bucket_features_from_hourly(hourly_sensor_rows(readings, chunk_hours), chunk_hours=chunk_hours)


def sensor_rolling_features(readings: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """24-hour rolling mean and deviation of each sensor on the 3-hour grid."""
    return rolling_features_from_hourly(hourly_sensor_rows(readings, chunk_hours), chunk_hours)


def telemetry_features_from_hourly(
    hourly: DataFrame, with_attributes: bool = True, keep_chunk: bool = False, chunk_hours: int = CHUNK_HOURS
) -> DataFrame:
    """Bucket and rolling sensor features of the same (machine, bucket end),
    keeping only complete rows."""
    attrs = ["model", "age"] if with_attributes else []
    cols = BUCKET_COLUMNS + attrs + ROLLING_COLUMNS
    b = sensor_buckets(hourly, with_attributes, chunk_hours)
    return b.where(F.col("_has") & all_present(cols)).select(KEY, *(["_chunk"] if keep_chunk else []), TIME, *cols)


def telemetry_feature_table(readings: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """The 3-hour and 24-hour sensor features side by side, complete rows only."""
    return telemetry_features_from_hourly(hourly_sensor_rows(readings, chunk_hours), chunk_hours=chunk_hours).select(
        KEY, TIME, *TELEMETRY_FEATURE_COLUMNS
    )


# ----------------------------------------------------------------- event side

FLAG_COLUMNS = (
    list(ERROR_TYPES) + [f"maint_{c}" for c in COMPONENTS] + [f"failure_{c}" for c in COMPONENTS]
)


def hourly_flag_rows(flags: DataFrame, chunk_hours: int | None = None) -> DataFrame:
    """Flags averaged per (machine, hour); ``failure`` true if any row says so.
    With ``chunk_hours`` rows are assigned to (machine, time chunk) with halo
    copies first, as for the readings."""
    extra = {"failure": F.bool_or("failure")}
    if not chunk_hours:
        return collapse_hourly(by_machine(flags), FLAG_COLUMNS, distinct_rows=False, extra=extra)
    chunked = with_chunks(flags, chunk_hours, LOOK_BACK_HOURS, LOOK_AHEAD_HOURS).repartition(KEY, "_chunk")
    return collapse_hourly(chunked, FLAG_COLUMNS, key=[KEY, "_chunk"], distinct_rows=False, extra=extra)


def failure_choice() -> F.Column:
    """The failing component's label of a flags hour: the lowest component whose
    flag is positive; a failure mark without any component flag names component
    1; NULL when the hour has no failure."""
    return F.coalesce(
        *[F.when(F.col(f"failure_{c}") > 0, F.lit(f"failure_{c}")) for c in COMPONENTS],
        F.when(F.col("failure"), F.lit("failure_comp1")),
    )


def failure_marks(off_grid: bool = False) -> F.Column:
    """Aggregate: the failure that marks the row at a bucket's end, one at exactly
    that time or, with ``off_grid``, also one inside the bucket that lies between
    two grid times. The lowest component wins."""
    if not off_grid:
        return at_bucket_end("failure_at")
    between = F.pmod(epoch_seconds(TIME), F.lit(3 * 3600)) != 0
    return F.min(F.when(~F.col("_in") | between, F.col("failure_at")))


def event_buckets(hourly_flags: DataFrame, chunk_hours: int = CHUNK_HOURS, off_grid: bool = False) -> DataFrame:
    """All event features of each (machine, bucket end ``T``) in one aggregate:
    24-hour error counts (NULL unless all 24 hours have a row) at the earliest
    hour of the bucket where non-NULL, running replacement counts at the bucket's
    earliest row, and ``failure_at`` -- the failure label of the flags hour
    exactly at ``T`` (see ``failure_marks`` for ``off_grid``). ``_has`` marks buckets
    holding at least one flags row.

    Windows run per (machine, time chunk). Running replacement counts are summed
    within the chunk over its own rows and completed with the totals of the
    machine's earlier chunks, taken from a per-chunk summary.
    """
    maint = [f"maint_{c}" for c in COMPONENTS]
    parts = [KEY, "_chunk"]
    h = _chunked(hourly_flags, chunk_hours)
    cols = {
        **rolling_sum_columns(ERROR_TYPES, key=parts),
        **running_total_columns(maint, key=parts, only=owns(TIME, chunk_hours)),
    }
    rolled = with_seconds(h).select(
        KEY, "_chunk", TIME, failure_choice().alias("failure_at"), *[c.alias(n) for n, c in cols.items()]
    )
    aggs = [first_present(c).alias(c) for c in ERROR_COUNT_COLUMNS]
    aggs += [first_row(c).alias(c) for c in MAINT_COUNT_COLUMNS]
    aggs += [failure_marks(off_grid).alias("failure_at"), F.bool_or("_in").alias("_has")]
    grouped = (
        with_bucket_roles(rolled).groupBy(KEY, "_chunk", "_T").agg(*aggs)
        .where(owns_bucket("_T", 3, chunk_hours))
        .withColumnRenamed("_T", TIME)
    )
    totals = h.where(owns(TIME, chunk_hours)).groupBy(KEY, "_chunk").agg(*[F.sum(m).alias(m) for m in maint])
    offsets = earlier_chunks(totals, {f"_off_{m}": F.sum(m) for m in maint})
    completed = grouped.join(offsets, [KEY, "_chunk"], "left").withColumns(
        {f"{m}_count": F.col(f"{m}_count") + F.coalesce(F.col(f"_off_{m}"), F.lit(0.0)) for m in maint}
    )
    return completed.drop(*[f"_off_{m}" for m in maint])


def rolling_error_counts(flags: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """Errors of each type per machine over the last 24 hours, on the 3-hour grid."""
    b = event_buckets(hourly_flag_rows(flags, chunk_hours), chunk_hours)
    return b.where("_has").select(KEY, TIME, *ERROR_COUNT_COLUMNS)


def cumulative_maintenance_counts(flags: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """Running count of replacements of each component, on the 3-hour grid."""
    b = event_buckets(hourly_flag_rows(flags, chunk_hours), chunk_hours)
    return b.where("_has").select(KEY, TIME, *MAINT_COUNT_COLUMNS)


def event_features_from_hourly(hourly_flags: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """Rolling error counts and running replacement counts, complete rows only."""
    cols = ERROR_COUNT_COLUMNS + MAINT_COUNT_COLUMNS
    b = event_buckets(hourly_flags, chunk_hours)
    return b.where(F.col("_has") & all_present(cols)).select(KEY, TIME, *cols)


def event_feature_table(flags: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """24-hour error counts and cumulative replacement counts, complete rows only."""
    return event_features_from_hourly(hourly_flag_rows(flags, chunk_hours), chunk_hours)


# --------------------------------------------------------------------- labels


def failure_hours(hourly_flags: DataFrame) -> DataFrame:
    """Machine-hours of flags with a failure, with the failing component's label."""
    return hourly_flags.select(KEY, TIME, failure_choice().alias(LABEL)).where(F.col(LABEL).isNotNull())


def label_rows(candidates: DataFrame, failure_col: str = LABEL, reach: int = LABEL_REACH,
               chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """Rows whose ``failure_col`` is set at their own time carry that label; each
    row then takes the label of the first carrying row among itself and its next
    ``reach`` rows of the machine, else ``none``.

    Positions are numbered per machine from per-chunk row numbers and chunk
    counts; each carrying row is fanned out to the ``reach + 1`` positions it
    labels and joined back, so the nearest upcoming failure wins without one
    window over a machine's whole history."""
    if "_chunk" not in candidates.columns:
        candidates = candidates.withColumn("_chunk", chunk_of(TIME, chunk_hours))
    # Only the keys and the failure mark travel through the position joins;
    # the wide feature rows stay where they are and take the label back by key.
    positioned = global_positions(candidates.select(KEY, "_chunk", TIME, failure_col), [TIME])
    labels = reach_back_labels(positioned, failure_col, reach, LABEL).select(KEY, "_chunk", TIME, LABEL)
    return (
        candidates.drop(failure_col)
        .join(labels, [KEY, "_chunk", TIME], "left")
        .withColumn(LABEL, F.coalesce(F.col(LABEL), F.lit(NO_FAILURE)))
    )


def _marked_candidates(readings: DataFrame, flags: DataFrame, chunk_hours: int = CHUNK_HOURS, off_grid: bool = False) -> DataFrame:
    """Complete sensor rows with the event features and failure mark at their time."""
    candidates = telemetry_features_from_hourly(
        hourly_sensor_rows(readings, chunk_hours), keep_chunk=True, chunk_hours=chunk_hours
    )
    events = event_buckets(hourly_flag_rows(flags, chunk_hours), chunk_hours, off_grid)
    # Both sides are partitioned by (machine, chunk): the join adds no exchange.
    return candidates.join(events, [KEY, "_chunk", TIME], "left")


def _labelled_candidates(readings: DataFrame, flags: DataFrame, chunk_hours: int = CHUNK_HOURS,
                         materialize=None, off_grid: bool = False) -> DataFrame:
    joined = _marked_candidates(readings, flags, chunk_hours, off_grid)
    # Labels need row positions across chunks, i.e. a second look at the rows;
    # ``materialize`` (e.g. DataFrame.checkpoint) computes them only once.
    if materialize is not None:
        joined = materialize(joined)
    return label_rows(joined, "failure_at", LABEL_REACH, chunk_hours)


def failure_labels(readings: DataFrame, flags: DataFrame, chunk_hours: int = CHUNK_HOURS,
                   materialize=None) -> DataFrame:
    """Label each complete sensor feature row with the component failing at it or
    within the machine's next seven rows, else ``none``. Failures off the 3-hour
    grid label nothing."""
    return _labelled_candidates(readings, flags, chunk_hours, materialize).select(KEY, TIME, LABEL)


def wide_labeled_feature_table(readings: DataFrame, flags: DataFrame, chunk_hours: int = CHUNK_HOURS,
                               materialize=None, off_grid: bool = False) -> DataFrame:
    """The 30-column labelled training table of the wide route: label reach is
    counted over the complete sensor rows, then rows lacking event features are
    dropped. Pass ``materialize=DataFrame.checkpoint`` (with a shared
    ``spark.checkpoint.dir``) to compute the feature rows once. With ``off_grid`` a
    failure between two 3-hour grid times marks the row at the next one; otherwise
    it labels nothing."""
    table = _labelled_candidates(readings, flags, chunk_hours, materialize, off_grid)
    return table.where(F.col("_has") & all_present(WIDE_COLUMNS)).select(*WIDE_COLUMNS)


def wide_feature_rows(readings: DataFrame, flags: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """The rows of ``wide_labeled_feature_table`` without their labels, which take several
    more passes over the rows."""
    cols = [c for c in WIDE_COLUMNS if c != LABEL]
    return _marked_candidates(readings, flags, chunk_hours).where(F.col("_has") & all_present(cols)).select(*cols)


# ------------------------------------------------------------------ fleet grid


def machine_hours(hourly: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """(machineID, datetime): every machine of ``hourly`` at every hour in which any
    of them has a row, machines x hours rows by definition. Each machine gets a row
    for every time chunk of the fleet, and the hours join on their chunk."""
    hours = hourly.select(TIME).distinct().withColumn("_span", chunk_of(TIME, chunk_hours))
    spans = hours.select(F.collect_set("_span")).scalar()
    machines = hourly.select(KEY).distinct().withColumn("_span", F.explode(spans))
    return machines.join(hours, "_span").select(KEY, TIME)


def fleet_hour_grid(readings: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """Every machine times every hour seen anywhere in the fleet, with the
    machine's collapsed sensor values at that hour or NULL."""
    hourly = collapse_hourly(readings, SENSORS).select(KEY, TIME, *SENSORS)
    return (
        machine_hours(hourly, chunk_hours)
        .join(hourly.withColumn("present", F.lit(True)), [KEY, TIME], "left")
        .withColumn("present", F.coalesce("present", F.lit(False)))
        .select(KEY, TIME, *SENSORS, "present")
    )
