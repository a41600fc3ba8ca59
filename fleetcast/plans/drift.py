"""How far the model's features have moved from the data it was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.operators.timeseries import by_hour
from fleetcast.plans.model import WIDE_LABEL, numeric_feature_columns, split_time
from fleetcast.plans.profiling import running_counts
from fleetcast.session import checkpointed
from fleetcast.sources.schemas import KEY, TIME

TRAIN = "train"
#: Values that one task orders and totals.
RANGE_VALUES = 250_000
SCHEMA = "feature string, month string, n_rows long, train_mean double, month_mean double, drift double"


def feature_drift_report(labelled: DataFrame, ratio: float = 0.5, materialize=checkpointed) -> DataFrame:
    """Per numeric feature and calendar month of test rows: row count, means and the
    Kolmogorov-Smirnov distance, the largest difference between the shares of train
    rows and of the month's rows that lie at or below any value.

    Rows are counted per distinct value, with a column for the train part and for
    each month, so one pass over the ordered values serves all months. Most values
    differ, so rows are spread before they are counted, and the number of ranges of
    ordered values follows the rows. A table without test rows gives no rows.
    """
    features = numeric_feature_columns(labelled, WIDE_LABEL)
    part = F.when(F.col(TIME) < split_time(labelled, ratio), F.lit(TRAIN)).otherwise(F.col(TIME).cast("string").substr(1, 7))
    rows = labelled.select(KEY, TIME, part.alias("part"), *features)
    sizes = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}  # one row a month
    months = sorted(sizes.keys() - {TRAIN})
    if not months:
        return labelled.sparkSession.createDataFrame([], SCHEMA)
    long = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in features]))
    means = rows.select("part", long).groupBy("column_name", "part").agg(F.avg("value").alias("mean"))
    parts = [TRAIN, *months]
    counts = by_hour(rows).select("part", long).groupBy("column_name", "value").agg(*[F.count_if(F.col("part") == p).alias(p) for p in parts])
    share = {p: F.col(p) / F.lit(sizes.get(p)) for p in parts}
    ranges = 1 + sum(sizes.values()) * len(features) // RANGE_VALUES
    distance = running_counts(counts, parts, ranges, materialize).groupBy("column_name").agg(
        *[F.max(F.abs(share[TRAIN] - share[m])).alias(m) for m in months])
    moved = distance.select("column_name", F.inline(F.array(*[
        F.struct(F.lit(m).alias("part"), F.lit(sizes[m]).cast("long").alias("n_rows"), F.col(m).alias("drift")) for m in months])))
    train = means.where(F.col("part") == TRAIN).select("column_name", F.col("mean").alias("train_mean"))
    return moved.join(means, ["column_name", "part"]).join(train, "column_name", "left").select(
        F.col("column_name").alias("feature"), F.col("part").alias("month"), "n_rows", "train_mean", F.col("mean").alias("month_mean"), "drift")
