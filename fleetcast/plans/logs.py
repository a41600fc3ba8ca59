"""Logs route: features and labels from the five raw logs (telemetry, errors,
replacements, failures, machines).

Telemetry is the largest input and one machine (a test stand) may report many
times per hour. It is therefore first reduced to one row per machine and clock
hour with a shuffle keyed on (machine, hour), which spreads a chatty machine's
rows over many tasks; only the hourly rows are then partitioned by machine for
the per-machine windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.columns import elapsed_days, hour_of, normalise_label
from fleetcast.operators.events import clean_events, with_parsed
from fleetcast.operators.timeseries import (
    CHUNK_HOURS,
    chunk_of,
    earlier_chunks,
    first_present,
    global_positions,
    latest_at_or_before,
    owns_bucket,
    reach_back_labels,
    rolling_sum_columns,
    with_bucket_roles,
    with_chunks,
    with_seconds,
)
from fleetcast.plans.wide import (
    ERROR_COUNT_COLUMNS,
    ROLLING_COLUMNS,
    BUCKET_COLUMNS,
    all_present,
    telemetry_features_from_hourly,
)
from fleetcast.sources.schemas import COMPONENTS, ERROR_TYPES, KEY, NO_FAILURE, SENSORS, TIME

SENSOR_FEATURE_COLUMNS = BUCKET_COLUMNS + ROLLING_COLUMNS
DAYS_COLUMNS = list(COMPONENTS)
LOGS_COLUMNS = (
    [KEY, TIME] + SENSOR_FEATURE_COLUMNS + ERROR_COUNT_COLUMNS + DAYS_COLUMNS + ["model", "age", "failure"]
)


def hourly_readings(telemetry: DataFrame) -> DataFrame:
    """Clean hourly sensor values per machine from the raw telemetry log.

    Kept rows have a machine and a valid time; identical rows count once. Each
    sensor is the mean of its non-NULL values in the clock hour; ``n_readings``
    counts the distinct kept rows. Glitch values are kept as given.
    """
    p = with_parsed(telemetry).where(F.col(KEY).isNotNull() & F.col("_t").isNotNull())
    p = p.withColumn("_hour", hour_of("_t"))
    # ``_hour`` derives from the time, so adding it to the de-duplication keys
    # changes nothing but lets both aggregations reuse the (machine, hour)
    # partitioning: one shuffle of the raw rows.
    distinct = p.repartition(KEY, "_hour").dropDuplicates([TIME, KEY, *SENSORS, "_hour"])
    return distinct.groupBy(KEY, F.col("_hour").alias(TIME)).agg(
        *[F.avg(s).alias(s) for s in SENSORS], F.count(F.lit(1)).alias("n_readings")
    )


def hourly_error_counts(errors: DataFrame) -> DataFrame:
    """Errors of each type per machine and clock hour from the raw error log;
    invalid rows ignored, identical rows (after normalising the label) once."""
    ev = clean_events(errors, "errors").withColumn(TIME, hour_of(TIME))
    return ev.groupBy(KEY, TIME).agg(
        *[F.count(F.when(F.col("label") == e, 1)).alias(e) for e in ERROR_TYPES]
    )


def error_counts_on_hours(hourly: DataFrame, error_hours: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """24-hour error counts on the 3-hour grid, with hourly error counts placed on
    the reading hours (0 where none; errors in hours without readings are lost).
    A count is NULL unless all 24 hours of its frame have readings; rows with all
    five counts present are kept. Frames run per (machine, time chunk) with a
    23-hour halo of the previous chunk."""
    spine = with_chunks(hourly.select(KEY, TIME), chunk_hours, 23, 0).repartition(KEY, "_chunk")
    placed = spine.join(with_chunks(error_hours, chunk_hours, 23, 0), [KEY, "_chunk", TIME], "left").na.fill(0, list(ERROR_TYPES))
    rolled = with_seconds(placed).select(
        KEY, "_chunk", TIME, *[c.alias(n) for n, c in rolling_sum_columns(ERROR_TYPES, key=[KEY, "_chunk"]).items()]
    )
    aggs = [first_present(c).alias(c) for c in ERROR_COUNT_COLUMNS] + [F.bool_or("_in").alias("_has")]
    grouped = (
        with_bucket_roles(rolled).groupBy(KEY, "_chunk", "_T").agg(*aggs)
        .where(owns_bucket("_T", 3, chunk_hours))
        .withColumnRenamed("_T", TIME)
    )
    return grouped.where(F.col("_has") & all_present(ERROR_COUNT_COLUMNS)).select(KEY, TIME, *ERROR_COUNT_COLUMNS)


def error_counts_from_log(errors: DataFrame, telemetry: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """24-hour error counts per type on the 3-hour grid from the raw error log."""
    return error_counts_on_hours(hourly_readings(telemetry), hourly_error_counts(errors), chunk_hours)


def days_since_replacement_on_hours(hourly: DataFrame, replacements: DataFrame, cutoff=None,
                                    chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """Fractional days since each component's latest replacement at or before
    each reading hour (NULL before the first), for hours strictly after
    ``cutoff`` (default: the earliest reading hour). Replacement history before
    the readings counts."""
    spine = hourly.select(KEY, TIME)
    if cutoff is None:
        cutoff = spine.select(F.min(TIME)).scalar()
    else:
        cutoff = F.lit(cutoff).cast("timestamp_ntz")
    last = latest_at_or_before(
        spine, replacements, {f"_last_{c}": F.col("label") == c for c in COMPONENTS}, chunk_hours=chunk_hours
    )
    return last.where(F.col(TIME) > cutoff).select(
        KEY, TIME, *[elapsed_days(TIME, f"_last_{c}").alias(c) for c in COMPONENTS]
    )


def days_since_replacement(maint: DataFrame, telemetry: DataFrame, cutoff=None,
                           chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """For each machine-hour of telemetry, fractional days since each component
    was last replaced, using replacement history from before the data."""
    return days_since_replacement_on_hours(
        hourly_readings(telemetry), clean_events(maint, "maint"), cutoff, chunk_hours
    )


def label_from_failures(candidates: DataFrame, failures: DataFrame, reach: int = 7,
                        chunk_hours: int = CHUNK_HOURS, materialize=None) -> DataFrame:
    """One row per candidate row and distinct component failing at exactly its
    (machine, time), else one row; rows without a failure take the component of
    the first failure row among their next ``reach`` rows (ordered by time then
    component), else ``none``. Positions are numbered per time chunk plus the
    counts of earlier chunks, and failures are fanned out over the positions
    they reach."""
    fails = failures.select(KEY, TIME, F.col("label").alias("failure")).distinct()
    # Positions and the reach are worked out on the keys alone; the feature
    # columns join back by (machine, time) at the end, once per label row.
    if materialize is not None:
        # The candidates feed both the positions and the final rows.
        candidates = materialize(candidates)
    keys = candidates.select(KEY, TIME)
    joined = keys.join(fails, [KEY, TIME], "left").withColumn("_chunk", chunk_of(TIME, chunk_hours))
    positioned = global_positions(joined, [TIME, "failure"])
    labelled = reach_back_labels(positioned, "failure", reach, "_label").select(
        KEY, TIME, F.coalesce("_label", F.lit(NO_FAILURE)).alias("failure")
    )
    extra = [c for c in candidates.columns if c not in (KEY, TIME, "_chunk")]
    if not extra:
        return labelled
    return candidates.select(KEY, TIME, *extra).join(labelled, [KEY, TIME], "inner")


def failure_labels_from_log(telemetry: DataFrame, failures: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """Label logs-route feature rows from the raw failure log; simultaneous
    failures keep one row each."""
    candidates = telemetry_features_from_hourly(hourly_readings(telemetry), with_attributes=False, chunk_hours=chunk_hours)
    labelled = label_from_failures(candidates.select(KEY, TIME), clean_events(failures, "failures"), 7, chunk_hours)
    return labelled.select(KEY, TIME, "failure")


def machine_attributes(machines: DataFrame) -> DataFrame:
    """Machine model (trimmed, lower-cased) and age by machine."""
    return machines.select(KEY, normalise_label("model").alias("model"), F.col("age"))


def logs_labeled_feature_table(
    telemetry: DataFrame, errors: DataFrame, maint: DataFrame, failures: DataFrame, machines: DataFrame,
    chunk_hours: int = CHUNK_HOURS,
    materialize=None,
) -> DataFrame:
    """The labelled training table from the five raw logs: 16 sensor features,
    24-hour error counts, days since each component's replacement at ``T``,
    machine model and age, and the failure label (one row per component when
    several fail together)."""
    hourly = hourly_readings(telemetry)
    if materialize is not None:
        # Hourly rows feed the sensor features, error counts and days since
        # replacement; compute them once.
        hourly = materialize(hourly)
    candidates = telemetry_features_from_hourly(hourly, with_attributes=False, chunk_hours=chunk_hours)
    labelled = label_from_failures(candidates, clean_events(failures, "failures"), 7, chunk_hours, materialize)
    errs = error_counts_on_hours(hourly, hourly_error_counts(errors), chunk_hours)
    days = days_since_replacement_on_hours(hourly, clean_events(maint, "maint"), None, chunk_hours)
    table = (
        labelled.join(errs, [KEY, TIME], "inner")
        .join(days, [KEY, TIME], "inner")
        .join(machine_attributes(machines), KEY, "inner")
    )
    return table.where(all_present(LOGS_COLUMNS)).select(*LOGS_COLUMNS)


def telemetry_gap_report(hourly: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """Each run of missing hours inside each machine's span of hourly readings:
    first and last missing hour and the number of hours missing.

    The previous reading hour is looked up within (machine, time chunk); the
    first row of a chunk takes the last hour of the machine's earlier chunks
    from a per-chunk summary, so no window spans a machine's whole history."""
    rows = hourly.select(KEY, TIME).withColumn("_chunk", chunk_of(TIME, chunk_hours))
    w = Window.partitionBy(KEY, "_chunk").orderBy(TIME)
    local = rows.withColumn("_prev", F.lag(TIME).over(w))
    last = earlier_chunks(rows.groupBy(KEY, "_chunk").agg(F.max(TIME).alias("_last")), {"_carry": F.max("_last")})
    steps = local.join(last, [KEY, "_chunk"], "left").withColumn("_prev", F.coalesce("_prev", "_carry"))
    hours = F.timestamp_diff("HOUR", F.col("_prev"), F.col(TIME))
    return steps.where(hours > 1).select(
        KEY,
        (F.col("_prev") + F.make_dt_interval(F.lit(0), F.lit(1))).alias("gap_start"),
        (F.col(TIME) - F.make_dt_interval(F.lit(0), F.lit(1))).alias("gap_end"),
        (hours - 1).cast("bigint").alias("hours_missing"),
    )
