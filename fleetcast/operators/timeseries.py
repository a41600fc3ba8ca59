"""Per-machine time-series operators: hourly collapse, buckets, rolling and
running windows, bucket sampling, label back-fill and as-of lookups.

Every window is partitioned by the machine key and ordered by time, so a
machine's rows are processed by one task and machines spread over the cluster.
Before any window, raw rows are collapsed to at most one row per machine and
hour, which bounds a machine's window group by the hours it covers rather than
by how often it reports. Frames are time-based (whole seconds), so a missing hour
is a real gap and never stretches a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.columns import bucket_end, epoch_seconds
from fleetcast.sources.schemas import KEY, TIME

HOUR = 3600


def by_machine(df: DataFrame, key: str = KEY) -> DataFrame:
    """Hash-partition rows by machine once, so later de-duplication, hourly
    aggregation, per-machine windows and joins on (machine, time) need no
    further exchange."""
    return df.repartition(key)


def by_hour(df: DataFrame, key: str = KEY, time: str = TIME) -> DataFrame:
    """Hash-partition rows by machine and time, ahead of an aggregate over them. A
    small file can hold millions of rows that repeat little but compress well; aggregated
    where they are read, they would all stay in one task's memory."""
    return df.repartition(key, time)


def collapse_hourly(
    df: DataFrame,
    means: Sequence[str],
    key: str = KEY,
    time: str = TIME,
    distinct_rows: bool = True,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per (machine, time): each value column becomes the mean of its
    non-NULL values. With ``distinct_rows`` identical rows count once.
    ``extra`` adds further aggregate columns."""
    if distinct_rows:
        df = df.dropDuplicates()
    aggs = [F.avg(c).alias(c) for c in means]
    if extra:
        aggs += [e.alias(n) for n, e in extra.items()]
    return df.groupBy(*_keys(key), time).agg(*aggs)


def with_seconds(df: DataFrame, time: str = TIME) -> DataFrame:
    """Add ``_sec``, whole seconds since 1970, the numeric order of time frames."""
    return df.withColumn("_sec", epoch_seconds(time))


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def trailing_window(key: str | Sequence[str] = KEY, hours: int = 24) -> Window:
    """Frame over the rows of the last ``hours`` hours, ending at the row
    (needs ``_sec`` from ``with_seconds``). ``key`` may list several partition
    columns, e.g. machine and time chunk."""
    return Window.partitionBy(*_keys(key)).orderBy("_sec").rangeBetween(-(hours - 1) * HOUR, 0)


def rolling_stat_columns(
    fields: Sequence[str],
    hours: int = 24,
    key: str = KEY,
    mean_suffix: str = "mean_24h",
    sd_suffix: str = "sd_24h",
) -> dict[str, Column]:
    """Rolling mean and sample deviation over the last ``hours`` hourly rows of
    each machine; NULL unless every hour of the frame has a non-NULL value."""
    w = trailing_window(key, hours)
    cols: dict[str, Column] = {}
    for f in fields:
        full = F.count(f).over(w) == hours
        cols[f"{f}{mean_suffix}"] = F.when(full, F.avg(f).over(w))
    for f in fields:
        full = F.count(f).over(w) == hours
        cols[f"{f}{sd_suffix}"] = F.when(full, F.stddev_samp(f).over(w))
    return cols


def rolling_sum_columns(
    fields: Sequence[str], hours: int = 24, key: str = KEY, suffix: str = "count"
) -> dict[str, Column]:
    """Rolling sum over the last ``hours`` hours; NULL unless each of those
    hours has a row."""
    w = trailing_window(key, hours)
    complete = F.count(F.lit(1)).over(w) == hours
    return {f"{f}{suffix}": F.when(complete, F.sum(f).over(w)).cast("double") for f in fields}


def running_total_columns(
    fields: Sequence[str], key: str | Sequence[str] = KEY, time: str = TIME, suffix: str = "_count",
    only: Column | None = None,
) -> dict[str, Column]:
    """Sum of each field over the partition's rows up to and including the row
    (rows where ``only`` is false add nothing); no warm-up."""
    w = Window.partitionBy(*_keys(key)).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    val = (lambda f: F.when(only, F.col(f))) if only is not None else (lambda f: F.col(f))
    return {f"{f}{suffix}": F.sum(val(f)).over(w).cast("double") for f in fields}


def with_bucket_roles(df: DataFrame, hours: int = 3, time: str = TIME) -> DataFrame:
    """Assign each row to the bucket holding it and, when the row lies exactly on
    the grid, also to the bucket ending at its time.

    Adds ``_T`` (bucket end) and ``_in`` (true for the row's own bucket ``[T -
    hours, T)``, false for the "row at T" role). One aggregate grouped by
    (machine, ``_T``) can then compute bucket statistics and pick values at the
    bucket end without a self-join; grid rows appear twice, other rows once.
    """
    on_grid = F.pmod(epoch_seconds(time), F.lit(hours * 3600)) == 0
    roles = F.array(
        F.struct(bucket_end(time, hours).alias("_T"), F.lit(True).alias("_in")),
        F.when(on_grid, F.struct(F.col(time).alias("_T"), F.lit(False).alias("_in"))),
    )
    exploded = df.withColumn("_role", F.explode(F.filter(roles, lambda r: r.isNotNull())))
    return exploded.withColumns({"_T": F.col("_role._T"), "_in": F.col("_role._in")}).drop("_role")


def in_bucket(c: str) -> Column:
    """A column's value on rows of their own bucket only."""
    return F.when(F.col("_in"), F.col(c))


def at_bucket_end(c: str) -> Column:
    """Aggregate: the value of the row exactly at the bucket end (NULL if none)."""
    return F.max(F.when(~F.col("_in"), F.col(c)))


def first_present(c: str, time: str = TIME) -> Column:
    """Aggregate: the value at the earliest time in the bucket where it is non-NULL."""
    return F.min_by(F.col(c), F.when(F.col("_in") & F.col(c).isNotNull(), F.col(time)))


def first_row(c: str, time: str = TIME) -> Column:
    """Aggregate: the value at the earliest row in the bucket."""
    return F.min_by(F.col(c), F.when(F.col("_in"), F.col(time)))


def latest_at_or_before(
    spine: DataFrame,
    events: DataFrame,
    fields: dict[str, Column],
    key: str = KEY,
    time: str = TIME,
    chunk_hours: int | None = None,
) -> DataFrame:
    """Backward as-of lookup: for every spine row (machine, time) and each named
    event condition, the latest event time of the machine at or before the row.

    Spine and events are unioned and scanned in time order per (machine, time
    chunk); the latest event of earlier chunks is carried in from a per-chunk
    summary, so no pairs are formed and no machine's whole history lands in
    one task. An event at exactly the row time counts.
    """
    chunk_hours = chunk_hours or CHUNK_HOURS
    tagged_events = events.select(
        key, time, *[F.when(cond, F.col(time)).alias(name) for name, cond in fields.items()],
        F.lit(False).alias("_spine"),
    )
    tagged_spine = spine.select(
        key, time, *[F.lit(None).cast("timestamp_ntz").alias(n) for n in fields],
        F.lit(True).alias("_spine"),
    )
    both = tagged_spine.unionByName(tagged_events).withColumn("_chunk", chunk_of(time, chunk_hours))
    w = Window.partitionBy(key, "_chunk").orderBy(time).rangeBetween(Window.unboundedPreceding, 0)
    local = both.select(key, time, "_chunk", "_spine", *[F.max(n).over(w).alias(n) for n in fields])
    per_chunk = both.groupBy(key, "_chunk").agg(*[F.max(n).alias(n) for n in fields])
    carried = earlier_chunks(per_chunk, {f"_carry{n}": F.max(n) for n in fields}, key)
    return (
        local.where("_spine")
        .join(carried, [key, "_chunk"], "left")
        .select(key, time, *[F.coalesce(n, f"_carry{n}").alias(n) for n in fields])
    )


# ---------------------------------------------------------------- time chunks
#
# A machine's history is split into fixed spans ("chunks") so that windows run
# per (machine, chunk): however many rows one machine holds, no task receives
# more than one chunk of it. Rows near a chunk's edge are also copied into the
# neighbouring chunk ("halo") so windows that look back or ahead stay exact;
# quantities that need the whole history (running totals, latest event so far,
# row positions) combine per-chunk results with small per-chunk summaries.

CHUNK_HOURS = 720


def chunk_of(time: str | Column, chunk_hours: int = CHUNK_HOURS) -> Column:
    """Chunk number of a time: whole ``chunk_hours`` spans since 1970."""
    return F.floor(epoch_seconds(time) / F.lit(chunk_hours * HOUR)).cast("long")


def with_chunks(
    df: DataFrame,
    chunk_hours: int = CHUNK_HOURS,
    before_hours: int = 23,
    after_hours: int = 0,
    time: str = TIME,
) -> DataFrame:
    """Add ``_chunk``: every row for its own chunk, plus a copy for the next
    chunk when it lies in the last ``before_hours`` of its chunk (look-back of
    the next chunk) and for the previous chunk when it lies in the first
    ``after_hours`` (inclusive) of its chunk (look-ahead of the previous one)."""
    if chunk_hours % 3 or chunk_hours < max(before_hours, after_hours, 3):
        raise ValueError("chunk_hours must be a multiple of 3 covering the look-back and look-ahead")
    width = chunk_hours * HOUR
    own = chunk_of(time, chunk_hours)
    sec = epoch_seconds(time)
    start = own * F.lit(width)
    chunks = F.array(
        own,
        F.when(sec >= start + F.lit(width - before_hours * HOUR), own + 1),
        F.when(sec <= start + F.lit(after_hours * HOUR), own - 1),
    )
    return df.withColumn("_chunk", F.explode(F.filter(chunks, lambda c: c.isNotNull())))


def owns(time: str | Column, chunk_hours: int = CHUNK_HOURS) -> Column:
    """True on a row's own chunk (not a halo copy)."""
    return chunk_of(time, chunk_hours) == F.col("_chunk")


def owns_bucket(bucket_end_col: str | Column, hours: int = 3, chunk_hours: int = CHUNK_HOURS) -> Column:
    """True when the bucket ending at the column belongs to the row's chunk
    (the chunk holding the bucket's start)."""
    c = F.col(bucket_end_col) if isinstance(bucket_end_col, str) else bucket_end_col
    return chunk_of(c - F.make_dt_interval(F.lit(0), F.lit(hours)), chunk_hours) == F.col("_chunk")


def earlier_chunks(per_chunk: DataFrame, agg, key: str = KEY) -> DataFrame:
    """Per (machine, chunk), ``agg`` (a window aggregate) over the machine's
    earlier chunks. The input has one row per machine and chunk, a table that
    grows with machines x time span / chunk size, not with rows."""
    w = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return per_chunk.select(key, "_chunk", *[a.over(w).alias(n) for n, a in agg.items()])


def global_positions(df: DataFrame, order: Sequence[str], key: str = KEY) -> DataFrame:
    """Add ``_idx``, the 1-based position of each row among its machine's rows
    in ``order``, computed per chunk plus the row counts of earlier chunks."""
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    local = df.withColumn("_rn", F.row_number().over(w))
    counts = local.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = earlier_chunks(counts, {"_off": F.sum("_n")}, key)
    return (
        local.join(offsets, [key, "_chunk"], "left")
        .withColumn("_idx", F.coalesce("_off", F.lit(0)) + F.col("_rn"))
        .drop("_rn", "_off")
    )


def reach_back_labels(df: DataFrame, value: str, reach: int, out: str, key: str = KEY) -> DataFrame:
    """Given ``_idx`` positions, each row takes the ``value`` of the nearest row
    at or after it within ``reach`` positions (NULL if none). Each labelled row
    is fanned out to the ``reach + 1`` positions it covers -- a table the size
    of the labelled rows, small next to the data -- and joined back by
    position, so no machine's rows are gathered in one window."""
    marks = df.where(F.col(value).isNotNull()).select(key, F.col("_idx").alias("_p"), F.col(value).alias("_v"))
    covered = marks.select(key, "_p", "_v", F.explode(F.sequence(F.col("_p") - reach, F.col("_p"))).alias("_idx"))
    nearest = covered.groupBy(key, "_idx").agg(F.min_by("_v", "_p").alias(out))
    return df.join(nearest, [key, "_idx"], "left")
