"""Validation and normalisation of the raw event logs (errors, replacements,
failures) and of the raw telemetry log.

A raw time is valid only as text exactly ``yyyy-MM-dd HH:mm:ss`` naming a real
instant; labels are trimmed and lower-cased before they are checked against the
log's vocabulary, so case and surrounding white space never split a category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.columns import normalise_label, parse_time_text
from fleetcast.sources.schemas import EVENT_LOGS, KEY, TIME

REASONS_TELEMETRY = ("bad_time", "null_machine", "unknown_machine", "repeat", "valid")
REASONS_EVENTS = ("bad_time", "null_machine", "unknown_machine", "bad_label", "repeat", "valid")


def label_column(log: str) -> str:
    return EVENT_LOGS[log][0]


def vocabulary(log: str) -> tuple[str, ...]:
    return EVENT_LOGS[log][1]


def with_parsed(df: DataFrame, log: str | None = None) -> DataFrame:
    """Add ``_t`` (parsed time or NULL) and, for an event log, ``label``
    (normalised) and ``_label_ok`` (label in the log's vocabulary)."""
    out = df.withColumn("_t", parse_time_text(TIME))
    if log is not None:
        lab = normalise_label(label_column(log))
        out = out.withColumn("label", lab).withColumn(
            "_label_ok", F.coalesce(lab.isin(*vocabulary(log)), F.lit(False))
        )
    return out


def clean_events(df: DataFrame, log: str, machines: DataFrame | None = None) -> DataFrame:
    """Valid rows of an event log as (machineID, datetime, label), repeats
    removed: non-NULL machine, valid time, label in the vocabulary and, when
    ``machines`` is given, a machine the fleet table knows."""
    p = with_parsed(df, log)
    valid = p.where(F.col(KEY).isNotNull() & F.col("_t").isNotNull() & F.col("_label_ok"))
    if machines is not None:
        valid = valid.join(machines.select(KEY).distinct(), KEY, "left_semi")
    return valid.select(KEY, F.col("_t").alias(TIME), "label").distinct()


def reason_column(has_time: Column, has_machine: Column, known: Column, label_ok: Column | None) -> Column:
    """First applying reason of the checks before the repeat check."""
    c = F.when(~has_time, "bad_time").when(~has_machine, "null_machine").when(~known, "unknown_machine")
    if label_ok is not None:
        c = c.when(~label_ok, "bad_label")
    return c.otherwise(F.lit(None))


def classify_rows(
    df: DataFrame, machines: DataFrame, identity: list[str] | None, log: str | None = None
) -> DataFrame:
    """Group identical rows and give each group its reasons.

    ``identity`` lists the columns that make two rows the same for the repeat
    check (all raw columns when None). Returns one row per identity group with
    the group's raw columns, ``reason`` of its first copy, ``n`` its size, and
    ``n_repeat`` the copies beyond the first that reach the repeat check.
    Grouping first keeps the work a partial aggregation: no row-level window.
    """
    p = with_parsed(df, log)
    known = machines.select(KEY).distinct().withColumn("_known", F.lit(True))
    p = p.join(known, KEY, "left").withColumn("_known", F.coalesce("_known", F.lit(False)))
    base = reason_column(
        F.col("_t").isNotNull(), F.col(KEY).isNotNull(), F.col("_known"),
        F.col("_label_ok") if log else None,
    )
    p = p.withColumn("_base", base)
    if identity is None:
        identity = list(df.columns)
    grouped = p.groupBy(*identity, "_base").agg(F.count(F.lit(1)).alias("n"))
    passes = F.col("_base").isNull()
    return grouped.select(
        *identity,
        F.coalesce("_base", F.lit("valid")).alias("reason"),
        F.col("n"),
        F.when(passes, F.col("n") - 1).otherwise(F.lit(0)).alias("n_repeat"),
    )


def reason_counts(classified: DataFrame) -> DataFrame:
    """Rows per reason from ``classify_rows`` groups, reasons without rows left out."""
    per_group = classified.select(
        F.explode(
            F.array(
                F.struct(F.col("reason").alias("reason"), (F.col("n") - F.col("n_repeat")).alias("k")),
                F.struct(F.lit("repeat").alias("reason"), F.col("n_repeat").alias("k")),
            )
        ).alias("x")
    ).select("x.reason", "x.k")
    return per_group.groupBy("reason").agg(F.sum("k").cast("bigint").alias("n_rows")).where("n_rows > 0")
