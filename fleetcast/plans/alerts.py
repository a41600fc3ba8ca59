"""Alert levels: how many failures each score threshold warns of, and how often in vain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.columns import epoch_seconds, from_epoch_seconds
from fleetcast.operators.timeseries import HOUR
from fleetcast.session import checkpointed
from fleetcast.sources.schemas import FAILURE_LABELS, KEY, TIME

THRESHOLDS = range(5, 100, 5)
GRID = 3 * HOUR


def component_failures(flags: DataFrame) -> DataFrame:
    """(machineID, datetime, label) of each component failing in an hour. A failure
    without a component's mark counts for the first one."""
    hours = flags.groupBy(KEY, TIME).agg(
        *[F.coalesce(F.bool_or(F.col(m) > 0), F.lit(False)).alias(m) for m in FAILURE_LABELS],
        F.coalesce(F.bool_or("failure"), F.lit(False)).alias("_any"))
    unnamed = F.col("_any") & ~reduce(lambda a, b: a | b, map(F.col, FAILURE_LABELS))
    fails = [F.when(F.col(m) | (unnamed if m == FAILURE_LABELS[0] else F.lit(False)), m) for m in FAILURE_LABELS]
    return hours.select(KEY, TIME, F.explode(F.array_compact(F.array(*fails))).alias("label"))


def alert_threshold_report(scores: DataFrame, failures: DataFrame, first_time, hours: int = 24,
                           materialize=checkpointed) -> DataFrame:
    """Per component and threshold in percent: failures, those warned of, alerts and
    false alerts.

    ``scores`` holds (machineID, datetime, label, score) of the 3-hour grid from
    ``first_time`` on. Each failure is fanned out to the grid times of the ``hours``
    before it, nine at most for a day, and meets the alerts there by equality."""
    levels = [(t, F.lit(t / 100)) for t in THRESHOLDS]
    alerts = materialize(scores.where(F.col("label").isin(*FAILURE_LABELS) & (F.col("score") >= levels[0][1])))
    at = epoch_seconds(TIME)
    grid = F.sequence(F.ceil((at - hours * HOUR) / GRID) * GRID, F.floor(at / GRID) * GRID, F.lit(GRID).cast("long"))
    ahead = failures.select(KEY, "label", F.col(TIME).alias("_failure"), F.explode(grid).alias("_at")) \
        .select(KEY, "label", "_failure", from_epoch_seconds(F.col("_at")).alias(TIME))
    right = ahead.select(KEY, TIME, "label").distinct().withColumn("_right", F.lit(True))
    false = F.col("_right").isNull()
    raised = alerts.join(right, [KEY, TIME, "label"], "left").groupBy("label").agg(
        *[F.count_if(F.col("score") >= x).alias(f"alerts{t}") for t, x in levels],
        *[F.count_if((F.col("score") >= x) & false).alias(f"false{t}") for t, x in levels])
    from_then = F.lit(first_time).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hours))
    best = ahead.where((F.col("_failure") >= from_then) & (F.col(TIME) < F.col("_failure"))) \
        .join(alerts, [KEY, TIME, "label"]).groupBy(KEY, "label", "_failure").agg(F.max("score").alias("score"))
    warned = best.groupBy("label").agg(*[F.count_if(F.col("score") >= x).alias(f"warned{t}") for t, x in levels])
    count = failures.where(F.col(TIME) >= from_then).groupBy("label").agg(F.count(F.lit(1)).alias("failures"))
    components = scores.sparkSession.createDataFrame([(m,) for m in FAILURE_LABELS], "label string")
    joined = reduce(lambda a, b: a.join(b, "label", "left"), [count, warned, raised], components).na.fill(0)
    return joined.select(F.col("label").alias("component"), F.inline(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col("failures"), F.col(f"warned{t}").alias("warned"),
                 F.col(f"alerts{t}").alias("alerts"), F.col(f"false{t}").alias("false_alerts")) for t in THRESHOLDS])))
