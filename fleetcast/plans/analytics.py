"""Reliability analytics over the cleaned event logs and hourly readings:
failure rates, component lifetimes, time between failures, errors and sensor
drift before failures, replacement counts, daily fleet health, top error
machines, one machine's event history, failures by age and approximate
fleet-wide statistics.

Look-backs relative to events ("the latest replacement before a failure",
"errors in the 24 hours before a failure") are range-framed windows over the
union of the two logs per machine: rows are scanned once in time order and no
event pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.columns import elapsed_days, epoch_seconds, hour_of, normalise_label, parse_time_text
from fleetcast.plans.profiling import exact_quantiles
from fleetcast.session import checkpointed
from fleetcast.sources.schemas import COMPONENTS, ERROR_TYPES, KEY, MODELS, SENSORS, TIME

HOURS_PER_YEAR = 8760.0
PERCENTILES = (0.01, 0.05, 0.5, 0.95, 0.99)


def _models(machines: DataFrame) -> DataFrame:
    return machines.select(KEY, normalise_label("model").alias("model"), "age")


def _components(spark) -> DataFrame:
    return spark.createDataFrame([(c,) for c in COMPONENTS], "component string")


def failure_rates_by_model(failures: DataFrame, machines: DataFrame, hourly: DataFrame) -> DataFrame:
    """Failures per machine-year per model and component (all 16 rows). A
    machine's exposure is its hourly reading rows / 8760; only machines with
    exposure and a known model count."""
    exposure = hourly.groupBy(KEY).agg((F.count(F.lit(1)) / F.lit(HOURS_PER_YEAR)).alias("years"))
    fleet = _models(machines).join(exposure, KEY, "inner").where(F.col("years") > 0)
    per_model = fleet.groupBy("model").agg(
        F.count(F.lit(1)).alias("machines"), F.sum("years").alias("machine_years")
    )
    fails = failures.join(fleet.select(KEY, "model"), KEY, "inner").groupBy("model", F.col("label").alias("component")).agg(
        F.count(F.lit(1)).alias("failures")
    )
    spark = failures.sparkSession
    grid = spark.createDataFrame([(m, c) for m in MODELS for c in COMPONENTS], "model string, component string")
    return (
        grid.join(per_model, "model", "left")
        .join(fails, ["model", "component"], "left")
        .select(
            "model", "component",
            F.coalesce("machines", F.lit(0)).cast("bigint").alias("machines"),
            F.coalesce("machine_years", F.lit(0.0)).alias("machine_years"),
            F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        )
        .withColumn("rate", F.try_divide(F.col("failures").cast("double"),
                                         F.when(F.col("machine_years") > 0, F.col("machine_years"))))
    )


def component_lifetimes(failures: DataFrame, replacements: DataFrame) -> DataFrame:
    """For each failure, the latest replacement of the same machine and component
    strictly before it and the days in service since then."""
    ev = failures.select(KEY, TIME, F.col("label").alias("component"), F.lit(True).alias("_fail")).unionByName(
        replacements.select(KEY, TIME, F.col("label").alias("component"), F.lit(False).alias("_fail"))
    ).withColumn("_sec", epoch_seconds(TIME))
    w = Window.partitionBy(KEY, "component").orderBy("_sec").rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(~F.col("_fail"), F.col(TIME))).over(w)
    return ev.withColumn("last_replacement", last).where("_fail").select(
        KEY, TIME, "component", "last_replacement",
        elapsed_days(TIME, "last_replacement").alias("days_in_service"),
    )


def component_survival(failures: DataFrame, replacements: DataFrame) -> DataFrame:
    """Share of each component still working after so many days in service (the
    Kaplan-Meier estimate), at every number of days at which one failed.

    A replacement starts a life, which the machine's next replacement or failure of
    that component ends. Lives that end without a failure, or that still last at the
    latest logged time, count as at risk up to their length."""
    events = replacements.select(KEY, "label", TIME, F.lit(False).alias("failed")).unionByName(
        failures.select(KEY, "label", TIME, F.lit(True).alias("failed"))
    ).groupBy(KEY, "label", TIME).agg(F.bool_or("failed").alias("failed"), F.bool_or(~F.col("failed")).alias("replaced"))
    w = Window.partitionBy(KEY, "label").orderBy(TIME)
    lives = events.withColumns({"_end": F.lead(TIME).over(w), "_failed": F.lead("failed").over(w)}).where("replaced")
    end = F.coalesce("_end", events.select(F.max(TIME)).scalar())
    per_day = lives.groupBy(F.col("label").alias("component"), F.floor(elapsed_days(end, TIME)).alias("days")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.coalesce("_failed", F.lit(False))).alias("failed"))
    by_days = Window.partitionBy("component").orderBy("days")
    at_risk = F.sum("_n").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    rates = per_day.withColumn("at_risk", at_risk)
    survival = F.product(1 - F.col("failed") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return rates.withColumn("survival", survival).where("failed > 0").select("component", "days", "at_risk", "failed", "survival")


def time_between_failures(failures: DataFrame, materialize=checkpointed) -> DataFrame:
    """Mean and median days between consecutive failures of the same component
    on the same machine, per component (all four present)."""
    w = Window.partitionBy(KEY, "label").orderBy(TIME)
    gaps = failures.withColumn("gap", elapsed_days(TIME, F.lag(TIME).over(w)))
    per = gaps.groupBy(F.col("label").alias("component")).agg(
        F.count(F.lit(1)).alias("n_failures"),
        F.count("gap").alias("n_intervals"),
        F.avg("gap").alias("mean_days"),
    )
    medians = exact_quantiles(gaps.select(F.col("label").alias("column_name"), F.col("gap").alias("value")), [0.5], materialize=materialize)
    per = per.join(medians.select(F.col("column_name").alias("component"), F.col("value").alias("median_days")), "component", "left")
    return _components(failures.sparkSession).join(per, "component", "left").select(
        "component",
        F.coalesce("n_failures", F.lit(0)).cast("bigint").alias("n_failures"),
        F.coalesce("n_intervals", F.lit(0)).cast("bigint").alias("n_intervals"),
        "mean_days", "median_days",
    )


def _hours_before(failures: DataFrame, hours: int) -> DataFrame:
    """Each failure fanned out to the clock hours that can hold times in the
    ``hours`` before it: a table of (failures x (hours + 1)) rows, small next
    to the readings, that turns a look-back into an equi-join on (machine, hour)."""
    f_hour = hour_of(TIME)
    return failures.select(
        KEY, F.col(TIME).alias("_f"), F.col("label").alias("component"),
        F.explode(F.sequence(F.lit(0), F.lit(hours))).alias("_back"),
    ).withColumn("_hour", F.timestamp_add("HOUR", -F.col("_back"), hour_of("_f"))).drop("_back")


def errors_before_failure(failures: DataFrame, errors: DataFrame, hours: int = 24) -> DataFrame:
    """Errors of each type on the same machine in ``(F - 24h, F]`` of each failure.

    Failures are fanned out over the clock hours of their look-back and joined
    to the errors by (machine, hour), so no machine's event history is gathered
    in one window."""
    covered = _hours_before(failures, hours)
    ev = errors.select(KEY, hour_of(TIME).alias("_hour"), F.col(TIME).alias("_e"), F.col("label").alias("error"))
    inside = (F.col("_e") > F.col("_f") - F.make_dt_interval(F.lit(0), F.lit(hours))) & (F.col("_e") <= F.col("_f"))
    joined = covered.join(ev, [KEY, "_hour"], "left").withColumn("_hit", F.when(inside, F.col("error")))
    counts = joined.groupBy(KEY, "_f", "component").agg(
        *[F.count(F.when(F.col("_hit") == e, 1)).alias(e) for e in ERROR_TYPES]
    )
    return counts.select(KEY, F.col("_f").alias(TIME), "component", *ERROR_TYPES)


def sensor_shift_before_failure(failures: DataFrame, hourly: DataFrame, hours: int = 48) -> DataFrame:
    """Mean per-machine z-score of each sensor over ``[F - 48h, F)`` before
    failures, per component and sensor (16 rows).

    Machine means and deviations are plain aggregates (partial aggregation,
    one row per machine); failures are fanned out over their look-back hours
    and joined to the hourly rows by (machine, hour)."""
    stats = hourly.groupBy(KEY).agg(
        *[F.avg(s).alias(f"_mu_{s}") for s in SENSORS], *[F.stddev_samp(s).alias(f"_sd_{s}") for s in SENSORS]
    )
    z = {s: F.try_divide(F.col(s) - F.col(f"_mu_{s}"), F.when(F.col(f"_sd_{s}") != 0, F.col(f"_sd_{s}"))) for s in SENSORS}
    scored = hourly.join(stats, KEY, "inner").select(KEY, F.col(TIME).alias("_hour"), *[c.alias(f"z_{s}") for s, c in z.items()])
    covered = _hours_before(failures, hours)
    inside = (F.col("_hour") >= F.col("_f") - F.make_dt_interval(F.lit(0), F.lit(hours))) & (F.col("_hour") < F.col("_f"))
    joined = covered.join(scored, [KEY, "_hour"], "left")
    per_failure = joined.groupBy(KEY, "_f", "component").agg(
        *[F.sum(F.when(inside, F.col(f"z_{s}"))).alias(f"sum_{s}") for s in SENSORS],
        *[F.count(F.when(inside, F.col(f"z_{s}"))).alias(f"cnt_{s}") for s in SENSORS],
    )
    long = per_failure.select(
        "component",
        F.inline(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(f"sum_{s}").alias("s"), F.col(f"cnt_{s}").alias("c")) for s in SENSORS])),
    )
    agg = long.groupBy("component", "sensor").agg(
        F.count(F.when(F.col("c") > 0, 1)).alias("n_failures"),
        F.sum("c").alias("n_hours"),
        F.try_divide(F.sum("s"), F.sum("c").cast("double")).alias("mean_z"),
    )
    spark = failures.sparkSession
    grid = spark.createDataFrame([(c, s) for c in COMPONENTS for s in SENSORS], "component string, sensor string")
    return grid.join(agg, ["component", "sensor"], "left").select(
        "component", "sensor",
        F.coalesce("n_failures", F.lit(0)).cast("bigint").alias("n_failures"),
        F.coalesce("n_hours", F.lit(0)).cast("bigint").alias("n_hours"),
        "mean_z",
    )


def replacement_counts(replacements: DataFrame, failures: DataFrame) -> DataFrame:
    """Replacements per machine and component, split into those at exactly a
    failure of the same machine and component and scheduled ones."""
    at_fail = failures.select(KEY, TIME, "label").distinct().withColumn("_at", F.lit(1))
    r = replacements.join(at_fail, [KEY, TIME, "label"], "left")
    return r.groupBy(KEY, F.col("label").alias("component")).agg(
        F.count(F.lit(1)).alias("replacements"),
        F.count("_at").alias("at_failure"),
        F.min(TIME).alias("first_replacement"),
        F.max(TIME).alias("last_replacement"),
    ).select(
        KEY, "component", "replacements", "at_failure",
        (F.col("replacements") - F.col("at_failure")).alias("scheduled"),
        "first_replacement", "last_replacement",
    )


def daily_fleet_health(hourly: DataFrame, errors: DataFrame, replacements: DataFrame, failures: DataFrame) -> DataFrame:
    """Per calendar day: machines reporting, hourly rows, mean sensor levels and
    counts of valid errors, replacements and failures."""
    day = F.to_date(TIME).alias("day")
    readings = hourly.groupBy(day).agg(
        F.count_distinct(KEY).alias("machines_reporting"),
        F.count(F.lit(1)).alias("hours"),
        *[F.avg(s).alias(s) for s in SENSORS],
    )
    events = (
        errors.select(day, F.lit("errors").alias("kind"))
        .unionByName(replacements.select(day, F.lit("replacements").alias("kind")))
        .unionByName(failures.select(day, F.lit("failures").alias("kind")))
        .groupBy("day")
        .agg(*[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in ("errors", "replacements", "failures")])
    )
    return readings.join(events, "day", "full").select(
        "day",
        F.coalesce("machines_reporting", F.lit(0)).cast("bigint").alias("machines_reporting"),
        F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours"),
        *SENSORS,
        *[F.coalesce(k, F.lit(0)).cast("bigint").alias(k) for k in ("errors", "replacements", "failures")],
    )


def top_error_machines(errors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` machines with most errors of each type (ties by machine id)."""
    counts = errors.groupBy(F.col("label").alias("error_type"), KEY).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("error_type").orderBy(F.desc("n"), F.asc(KEY))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("error_type", "rank", KEY, "n")


def machine_event_timeline(errors: DataFrame, replacements: DataFrame, failures: DataFrame, machine: int) -> DataFrame:
    """One machine's valid errors, replacements and failures in one history,
    ordered by time, then failure, replacement, error, then label."""
    ev = (
        failures.select(KEY, TIME, F.lit("failure").alias("kind"), "label", F.lit(0).alias("_o"))
        .unionByName(replacements.select(KEY, TIME, F.lit("replacement").alias("kind"), "label", F.lit(1).alias("_o")))
        .unionByName(errors.select(KEY, TIME, F.lit("error").alias("kind"), "label", F.lit(2).alias("_o")))
        .where(F.col(KEY) == machine)
    )
    w = Window.partitionBy(KEY).orderBy(TIME, "_o", "label")
    return ev.select(F.row_number().over(w).cast("int").alias("seq"), TIME, "kind", "label")


def failure_counts_by_age(failures: DataFrame, machines: DataFrame) -> DataFrame:
    """Machines, failures and failures per machine by machine age in years."""
    m = machines.where(F.col("age").isNotNull()).select(KEY, "age")
    per_machine = failures.groupBy(KEY).agg(F.count(F.lit(1)).alias("f"))
    return m.join(per_machine, KEY, "left").groupBy("age").agg(
        F.count(F.lit(1)).alias("machines"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("failures"),
    ).withColumn("per_machine", F.col("failures") / F.col("machines"))


def approx_sensor_percentiles(hourly: DataFrame, machines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of each sensor per machine model over the whole
    history (rank error within 1/accuracy of n), with exact value counts."""
    joined = hourly.join(_models(machines).select(KEY, "model"), KEY, "left")
    long = joined.select(
        "model",
        F.inline(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in SENSORS])),
    )
    agg = long.groupBy("model", "sensor").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", list(PERCENTILES), accuracy).alias("q"),
    )
    ranks = agg.select("model", "sensor", "n", "q", F.posexplode(F.array(*[F.lit(p) for p in PERCENTILES])).alias("i", "p"))
    return ranks.select("model", "sensor", "p", "n", F.get("q", F.col("i")).alias("value"))


def approx_daily_reporting_machines(telemetry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact rows and an approximate (HyperLogLog++) count of distinct
    reporting machines, for fleets too large for exact distinct counts."""
    t = parse_time_text(TIME)
    valid = telemetry.where(F.col(KEY).isNotNull() & t.isNotNull()).select(F.to_date(t).alias("day"), KEY)
    return valid.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(KEY, rsd).alias("machines")
    )
