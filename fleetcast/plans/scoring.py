"""Scoring with a stored model: the fleet at one instant, one machine's alert,
one machine's timeline, all labelled rows, and the save/load round trip.

Rows are always looked up by key (machine, time) and filtered before the model
is applied, so scoring one instant touches only that instant's rows; a machine
or time without a feature row gives a NULL prediction, never another row's.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.columns import component_number
from fleetcast.plans.model import WIDE_LABEL, load_model, predict, save_model
from fleetcast.sources.schemas import KEY, NO_FAILURE, TIME


def _ts(instant):
    return F.lit(instant).cast("timestamp_ntz")


def fleet_snapshot(model: PipelineModel, table: DataFrame, instant) -> DataFrame:
    """Predicted beside actual label for every machine's row at exactly ``instant``."""
    rows = table.where(F.col(TIME) == _ts(instant))
    return predict(model, rows).select(KEY, TIME, "predicted", F.col(WIDE_LABEL).alias("actual"))


def machine_alert(spark: SparkSession, model: PipelineModel, table: DataFrame, machine: int, instant) -> DataFrame:
    """Exactly one row: the predicted label of the machine's row at ``instant``
    (NULL without a row), whether it is a failure alert and which component."""
    key = spark.range(1).select(F.lit(machine).cast("bigint").alias(KEY), _ts(instant).alias(TIME))
    rows = table.where((F.col(KEY) == machine) & (F.col(TIME) == _ts(instant)))
    scored = predict(model, rows).select(KEY, TIME, "predicted")
    out = key.join(scored, [KEY, TIME], "left")
    alert = F.when(F.col("predicted").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("predicted") != NO_FAILURE)
    return out.select(
        KEY, TIME, "predicted", alert.alias("alert"),
        F.when(alert, component_number("predicted")).alias("component"),
    )


def prediction_timeline(
    spark: SparkSession, model: PipelineModel, table: DataFrame, machine: int, instant, days: int = 5
) -> DataFrame:
    """The machine's predicted label at the same time of day over ``days`` days
    before and after ``instant`` (2 * days + 1 rows); NULL where there is no
    feature row. Nothing is extrapolated."""
    offsets = spark.range(-days, days + 1).select(
        F.col("id").cast("int").alias("offset_days"),
        (_ts(instant) + F.make_dt_interval(F.col("id").cast("int"))).alias(TIME),
    )
    lo = _ts(instant) - F.make_dt_interval(F.lit(days))
    hi = _ts(instant) + F.make_dt_interval(F.lit(days))
    rows = table.where((F.col(KEY) == machine) & (F.col(TIME) >= lo) & (F.col(TIME) <= hi))
    scored = predict(model, rows).select(TIME, "predicted")
    return offsets.join(scored, TIME, "left").select(
        "offset_days", TIME, F.date_format(TIME, "yyyy-MM-dd").alias("day"), "predicted"
    )


def save_load_roundtrip(
    spark: SparkSession, model: PipelineModel, meta: dict, table: DataFrame, root: str, version: str
) -> DataFrame:
    """Save the model under ``version`` (overwriting), load it back and score the
    hold-out rows with both: predicted_before and predicted_after per row."""
    save_model(spark, model, root, version, meta["split_time"])
    reloaded, meta_after = load_model(spark, root, version)
    if meta_after["split_time"] != meta["split_time"]:
        raise AssertionError("split time changed across save and load")
    test = table.where(F.col(TIME) >= _ts(meta["split_time"]))
    before = predict(model, test).select(KEY, TIME, F.col("predicted").alias("predicted_before"))
    after = predict(reloaded, test).select(KEY, TIME, F.col("predicted").alias("predicted_after"))
    return before.join(after, [KEY, TIME], "inner")


def holdout_class_recall(model: PipelineModel, meta: dict, table: DataFrame) -> DataFrame:
    """Per label of the model's vocabulary: hold-out support, correct
    predictions and recall (NULL without support)."""
    test = table.where(F.col(TIME) >= _ts(meta["split_time"]))
    scored = predict(model, test)
    per = scored.groupBy(F.col(WIDE_LABEL).alias("label")).agg(
        F.count(F.lit(1)).alias("support"),
        F.count(F.when(F.col("predicted") == F.col(WIDE_LABEL), 1)).alias("correct"),
    )
    spark = table.sparkSession
    vocab = spark.createDataFrame([(lab,) for lab in meta["labels"]], "label string")
    out = vocab.join(per, "label", "left").select(
        "label",
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
    )
    return out.withColumn(
        "recall", F.try_divide(F.col("correct").cast("double"), F.when(F.col("support") > 0, F.col("support")))
    )


def describe_model(spark: SparkSession, model: PipelineModel, meta: dict) -> DataFrame:
    """What is kept with a fitted classifier: each label with its index, the
    model levels and the split time."""
    ovr = model.stages[-2]
    rows = [
        (lab, i, ",".join(meta["levels"]), meta["split_time"], len(ovr.models))
        for i, lab in enumerate(meta["labels"])
    ]
    return spark.createDataFrame(
        rows, "label string, index int, levels string, split_time timestamp_ntz, n_classifiers int"
    )
