"""Profiling and inspection queries over the input tables and the labelled
table: null and repeat counts, column profiles, numeric summaries, category
frequencies, an age histogram and small look-ups for users choosing what to
score. Each table is summarised by one aggregate and the result unpivoted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions.columns import normalise_label, parse_time_text
from fleetcast.session import checkpointed
from fleetcast.sources.schemas import (
    COMPONENTS,
    ERROR_TYPES,
    EVENT_LOGS,
    FAILURE_LABELS,
    KEY,
    MODELS,
    NO_FAILURE,
    SENSORS,
    TIME,
)

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)


def _unpivot_row(agg_row: DataFrame, entries: list[tuple[dict, dict]]) -> DataFrame:
    """Turn a one-row aggregate into rows: each entry maps output names to
    literal values and to columns of ``agg_row``."""
    structs = [
        F.struct(*[F.lit(v).alias(k) for k, v in lits.items()], *[F.col(c).alias(k) for k, c in cols.items()])
        for lits, cols in entries
    ]
    return agg_row.select(F.inline(F.array(*structs)))


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, rows repeating an earlier identical row
    and distinct non-NULL values. Text is compared exactly."""
    out = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs += [F.count(c).alias(f"_nn{i}"), F.count_distinct(c).alias(f"_nd{i}")]
        distinct_rows = df.distinct().select(F.count(F.lit(1))).scalar()
        row = df.agg(*aggs).withColumn("_drows", distinct_rows)
        entries = [
            (
                {"table_name": name, "column_name": c},
                {"n_rows": "_rows", "_nn": f"_nn{i}", "n_distinct": f"_nd{i}", "_drows": "_drows"},
            )
            for i, c in enumerate(cols)
        ]
        out.append(_unpivot_row(row, entries))
    both = reduce(DataFrame.unionByName, out)
    return both.select(
        "table_name", "column_name", "n_rows",
        (F.col("n_rows") - F.col("_nn")).alias("n_null"),
        (F.col("n_rows") - F.col("_drows")).alias("n_repeat_rows"),
        "n_distinct",
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, position and non-NULL count of every column of every table."""
    out = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(c).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
        row = df.agg(*aggs)
        entries = [
            (
                {"table_name": name, "column_name": f.name, "position": i + 1, "data_type": f.dataType.simpleString()},
                {"n_rows": "_rows", "n_non_null": f"_nn{i}"},
            )
            for i, f in enumerate(df.schema.fields)
        ]
        out.append(_unpivot_row(row, entries))
    return reduce(DataFrame.unionByName, out).select(
        "table_name", "column_name", F.col("position").cast("int"), "data_type", "n_rows", "n_non_null"
    )


def running_counts(counts: DataFrame, columns: list[str], partitions: int | None = None,
                   materialize=checkpointed) -> DataFrame:
    """``counts`` (one row per ``column_name`` and ``value``) with each of ``columns``
    replaced by its total over all values up to the row's, computed without
    gathering any column in one task.

    Rows are range-partitioned and totalled within their partition; totals of the
    earlier partitions (one row per partition and column) are added. Without ``partitions``
    the number of ranges follows the rows, as far as the session's shuffles do. The ranged
    rows are used twice, so ``materialize`` keeps one copy of them: ranged anew, they could
    be cut elsewhere."""
    ranges = [partitions] if partitions else []
    ranged = materialize(counts.repartitionByRange(*ranges, "column_name", "value").withColumn("_pid", F.spark_partition_id()))
    w_local = Window.partitionBy("_pid", "column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    w_parts = Window.partitionBy("column_name").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("column_name", "_pid").agg(*[F.sum(c).alias(c) for c in columns])
    earlier = totals.select("column_name", "_pid", *[F.coalesce(F.sum(c).over(w_parts), F.lit(0)).alias(f"_off_{c}") for c in columns])
    kept = [c for c in counts.columns if c not in columns]
    local = ranged.select("_pid", *kept, *[F.sum(c).over(w_local).alias(c) for c in columns])
    return local.join(earlier, ["column_name", "_pid"]).select(*kept, *[(F.col(c) + F.col(f"_off_{c}")).alias(c) for c in columns])


def exact_quantiles(long: DataFrame, probs=(0.25, 0.5, 0.75), partitions: int | None = None,
                    materialize=checkpointed) -> DataFrame:
    """Exact quantiles with linear interpolation (position p(n-1) among the
    sorted values, 0-based) of ``value`` per ``column_name``.

    Values are first counted per (column, value), so repeated values -- however
    many -- become one row. Running counts give every value the range of ranks it
    covers. Only the rows covering the wanted ranks are kept and interpolated.
    Returns (column_name, p, value).
    """
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_cnt"))
    local = running_counts(counts.withColumn("_end", F.col("_cnt")), ["_end"], partitions, materialize)
    n = local.groupBy("column_name").agg(F.max("_end").alias("_n"))
    pos = [(p, (F.col("_n") - 1) * F.lit(p)) for p in probs]
    wanted = n.select(
        "column_name",
        F.array(*[F.struct(F.lit(p).alias("p"), x.alias("pos"), F.floor(x).alias("lo"), F.ceil(x).alias("hi")) for p, x in pos]).alias("_want"),
        F.array_distinct(F.array(*[r for _, x in pos for r in (F.floor(x), F.ceil(x))])).alias("_ranks"),
    )
    spans = (
        local.withColumn("_start", F.col("_end") - F.col("_cnt"))
        .join(wanted, "column_name")
        .select("column_name", "value", "_want",
                F.explode(F.filter("_ranks", lambda r: (r >= F.col("_start")) & (r < F.col("_end")))).alias("_rank"))
    )
    at_rank = spans.groupBy("column_name").agg(
        F.map_from_entries(F.collect_list(F.struct("_rank", "value"))).alias("_at"), F.first("_want").alias("_want")
    )
    per_p = at_rank.select("column_name", "_at", F.explode("_want").alias("w"))
    lo_v = F.element_at("_at", F.col("w.lo"))
    hi_v = F.element_at("_at", F.col("w.hi"))
    return per_p.select(
        "column_name", F.col("w.p").alias("p"),
        (lo_v + (F.col("w.pos") - F.col("w.lo")) * (hi_v - lo_v)).alias("value"),
    )


def describe_columns(df: DataFrame, exact: bool = True, accuracy: int = 100000, materialize=checkpointed) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles (linear interpolation at
    position p(n-1)) and maximum of every numeric column, NULLs ignored.

    Quartiles are exact by default (``exact_quantiles``); ``exact=False`` uses
    ``percentile_approx`` instead, a single pass with bounded memory.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    aggs = []
    for i, c in enumerate(numeric):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    row = df.agg(*aggs)
    entries = [
        (
            {"column_name": c},
            {"n": f"n{i}", "mean": f"mean{i}", "sd": f"sd{i}", "min": f"min{i}", "max": f"max{i}",
             **({} if exact else {"_q": f"q{i}"})},
        )
        for i, c in enumerate(numeric)
    ]
    stats = _unpivot_row(row, entries)
    if not exact:
        return stats.select(
            "column_name", "n", "mean", "sd", "min",
            F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
        )
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in numeric
    ])))
    q = exact_quantiles(long, materialize=materialize).groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
    )
    return stats.join(q, "column_name", "left").select(
        "column_name", "n", "mean", "sd", "min", "q25", "q50", "q75", "max"
    )


def _vocabulary_rows(source: str, values) -> list[tuple[str, str]]:
    return [(source, v) for v in values]


def category_frequencies(logs: dict[str, DataFrame], machines: DataFrame, labelled: DataFrame) -> DataFrame:
    """Frequency of each category per source (errors, maint, failures, machines,
    labels), largest first, with every vocabulary value present (0 if unused) and
    values outside the vocabulary listed too. Log rows count when the time is
    valid and the machine is not NULL; repeats count; NULL values are skipped."""
    parts = []
    for log, df in logs.items():
        label = EVENT_LOGS[log][0]
        ok = F.col(KEY).isNotNull() & parse_time_text(TIME).isNotNull()
        parts.append(df.where(ok).select(F.lit(log).alias("source"), normalise_label(label).alias("category")))
    parts.append(machines.select(F.lit("machines").alias("source"), normalise_label("model").alias("category")))
    parts.append(labelled.select(F.lit("labels").alias("source"), F.col("comp_to_fail").alias("category")))
    observed = (
        reduce(DataFrame.unionByName, parts)
        .where(F.col("category").isNotNull())
        .groupBy("source", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    vocab = (
        _vocabulary_rows("errors", ERROR_TYPES) + _vocabulary_rows("maint", COMPONENTS)
        + _vocabulary_rows("failures", COMPONENTS) + _vocabulary_rows("machines", MODELS)
        + _vocabulary_rows("labels", FAILURE_LABELS + (NO_FAILURE,))
    )
    spark = observed.sparkSession
    zeros = spark.createDataFrame(vocab, "source string, category string").withColumn("n", F.lit(0).cast("bigint"))
    counts = observed.unionByName(zeros).groupBy("source", "category").agg(F.sum("n").cast("bigint").alias("n"))
    places = counts.select(F.col("source").alias("column_name"), F.struct((-F.col("n")).alias("less"), "category").alias("value"), F.lit(1).alias("rank"))
    return running_counts(places, ["rank"]).select(
        F.col("column_name").alias("source"), "value.category", (-F.col("value.less")).alias("n"), F.col("rank").cast("int"))


def age_histogram_by_model(machines: DataFrame, bins: int = 20) -> DataFrame:
    """Machine ages in ``bins`` shared equal-width bins, counted per model; every
    model gets every bin. The last bin also holds the greatest age; when all ages
    are equal every age is in bin 1."""
    m = machines.where(F.col("age").isNotNull()).select(normalise_label("model").alias("model"), F.col("age").cast("double").alias("age"))
    rng = m.agg(F.min("age").alias("lo"), F.max("age").alias("hi"))
    lo, hi = rng.select("lo").scalar(), rng.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.floor((F.col("age") - lo) * bins / (hi - lo)) + 1, F.lit(bins)))
    counts = m.groupBy("model", b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = m.select("model").distinct().select("model", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["model", "bin"], "left").select(
        "model", "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_start"),
        (lo + F.col("bin") * width).alias("bin_end"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def sensor_series_range(hourly: DataFrame, machine: int, sensor: str, start, end) -> DataFrame:
    """One machine's hourly values of one sensor strictly between two times."""
    if sensor not in SENSORS:
        raise ValueError(f"unknown sensor {sensor}")
    a = start if isinstance(start, Column) else F.lit(start).cast("timestamp_ntz")
    b = end if isinstance(end, Column) else F.lit(end).cast("timestamp_ntz")
    return hourly.where((F.col(KEY) == machine) & (F.col(TIME) > a) & (F.col(TIME) < b)).select(
        TIME, F.col(sensor).alias("value")
    )


def any_flag_rows(flags: DataFrame) -> DataFrame:
    """Flags rows (repeats included) where any error or component failure is
    marked with exactly 1, with the error total and the failed components."""
    errors = list(ERROR_TYPES)
    fails = [f"failure_{c}" for c in COMPONENTS]
    any_one = reduce(lambda a, b: a | b, [F.col(c) == 1 for c in errors + fails])
    failed = F.concat_ws(",", *[F.when(F.col(c) == 1, F.lit(c)) for c in fails])
    total = reduce(lambda a, b: a + b, [F.col(c).cast("bigint") for c in errors])
    return flags.where(any_one).select(KEY, TIME, total.alias("n_errors"), failed.alias("failed"), "failure")


def labeled_rows_of_class(labelled: DataFrame, label: str, n: int = 16) -> DataFrame:
    """The first ``n`` labelled rows of one class by machine and time (a
    distributed top-n), numbered from 1."""
    top = labelled.where(F.col("comp_to_fail") == label).orderBy(KEY, TIME).limit(n)
    w = Window.orderBy(KEY, TIME)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), KEY, TIME, "comp_to_fail",
        "voltmean_3h", "error1count", "maint_comp1_count",
    )


def fleet_features_at_instant(labelled: DataFrame, instant) -> DataFrame:
    """All labelled feature rows at exactly one instant."""
    return labelled.where(F.col(TIME) == F.lit(instant).cast("timestamp_ntz"))


def distinct_machines_and_times(labelled: DataFrame) -> DataFrame:
    """Distinct machines and distinct feature times with their row counts."""
    machines = labelled.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("machine").alias("kind"), F.col(KEY).alias("value_id"),
        F.lit(None).cast("timestamp_ntz").alias("value_time"), "n_rows",
    )
    times = labelled.groupBy(TIME).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("time").alias("kind"), F.lit(None).cast("bigint").alias("value_id"),
        F.col(TIME).alias("value_time"), "n_rows",
    )
    return machines.unionByName(times)
