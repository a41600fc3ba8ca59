"""Classification metrics from (actual, predicted) label pairs.

Everything is derived from the confusion counts, a table of at most
classes x classes rows, so the metrics cost one aggregation over the
predictions however many rows are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.sources.schemas import COMPONENTS, NO_FAILURE


def rule_predictions(labelled: DataFrame) -> DataFrame:
    """A fixed stand-in classifier: ``failure_comp{i}`` for the lowest ``i`` with
    at least one type-``i`` error in the last 24 hours, else ``none``. Useful to
    check the metric operators independently of any trained model."""
    rule = F.coalesce(
        *[F.when(F.col(f"error{i}count") >= 1, F.lit(f"failure_comp{i}")) for i in range(1, len(COMPONENTS) + 1)],
        F.lit(NO_FAILURE),
    )
    return labelled.withColumn("predicted", rule)


def confusion_counts(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Rows by (actual, predicted) over every pair of the sorted union of labels,
    zeros included. The pairs come from exploding the (small) label set, not
    from a join."""
    return with_all_pairs(label_pairs(pred, actual, predicted))


def label_pairs(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Rows by (actual, predicted), as far as they occur."""
    return pred.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(F.count(F.lit(1)).alias("n"))


def with_all_pairs(pairs: DataFrame) -> DataFrame:
    """``label_pairs`` with the pairs that do not occur, at 0."""
    labels = pairs.select(F.array_union(F.collect_set("actual"), F.collect_set("predicted")).alias("labels"))
    grid = labels.select(F.explode("labels").alias("actual"), "labels").select(
        "actual", F.explode("labels").alias("predicted")
    )
    return grid.join(pairs, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def per_class_from_confusion(conf: DataFrame) -> DataFrame:
    """Support, predicted count, correct, precision (0 when never predicted),
    recall (NULL without support) and F1 per label."""
    support = conf.groupBy(F.col("actual").alias("label")).agg(F.sum("n").alias("support"))
    predicted = conf.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("predicted_n"))
    correct = conf.where(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("label"), F.col("n").alias("correct"))
    t = support.join(predicted, "label", "full").join(correct, "label", "full").select(
        "label",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("support", "predicted_n", "correct")],
    )
    precision = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.when(F.col("predicted_n") > 0, F.col("predicted_n"))), F.lit(0.0))
    recall = F.try_divide(F.col("correct").cast("double"), F.when(F.col("support") > 0, F.col("support")))
    t = t.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(F.col("recall").isNull(), F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                F.when((F.col("precision") + F.col("recall")) > 0, F.col("precision") + F.col("recall"))),
                   F.lit(0.0))
    )
    return t.withColumn("f1", f1).select("label", "support", "predicted_n", "correct", "precision", "recall", "f1")


def metrics_from_confusion(conf: DataFrame) -> DataFrame:
    """One row: n, accuracy, support-weighted precision and recall, and their
    harmonic F1 (0 when both are 0); NULL metrics when there are no rows."""
    per = per_class_from_confusion(conf)
    agg = per.agg(
        F.sum("support").cast("bigint").alias("n"),
        F.sum("correct").alias("_correct"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.coalesce(F.col("recall"), F.lit(0.0)) * F.col("support")).alias("_wr"),
    )
    n = F.when(F.col("n") > 0, F.col("n").cast("double"))
    out = agg.select(
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.try_divide(F.col("_correct").cast("double"), n).alias("accuracy"),
        F.try_divide(F.col("_wp"), n).alias("precision"),
        F.try_divide(F.col("_wr"), n).alias("recall"),
    )
    f1 = F.when(F.col("precision").isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                F.when((F.col("precision") + F.col("recall")) > 0, F.col("precision") + F.col("recall"))),
                   F.lit(0.0))
    )
    return out.withColumn("f1", f1)
